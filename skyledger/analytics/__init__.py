"""Reports and diagnostics, implemented as DataFrame transformations."""
