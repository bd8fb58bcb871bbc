"""Built-in catalogue of licence texts and notices, keyed by SPDX identifier."""

import csv
from collections.abc import Iterator
from importlib import resources
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.frames import create_lookup_table

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Names used for each licence in notices and titles.
_LICENCE_NAMES = {
    "MIT": ["MIT"],
    "ISC": ["ISC"],
    "0BSD": ["BSD Zero Clause"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "Zlib": ["zlib"],
    "Unlicense": [],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
}
# Full name and versions in use for each versioned licence family.
_VERSIONED_LICENCES = {
    "Apache": ("Apache License", ["2.0"]),
    "MPL": ("Mozilla Public License", ["2.0"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
# The Creative Commons conditions, their valid combinations and their versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}
# Phrases that precede the licence name in a one-line notice.
_NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
]
_NOTICE_VERBS = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
]
_NOTICE_ARTICLES = ["", "a", "the", "the terms of the"]
# Opening paragraphs of the standard licence headers.
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at"
)
_MOZILLA_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
    "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)
_GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) "
    "any later version."
)


def load_known_licences(spark: SparkSession) -> DataFrame:
    """Load the built-in catalogue: each `licence` with its `text` or, for long licences, just its canonical `digest`.

    The digests cover each published text both with and without its "how to apply" appendix.
    """
    digests_csv = (resources.files(__package__) / "licence_digests.csv").read_text(
        encoding="utf-8"
    )
    digest_rows = [
        (row["licence"], None, row["digest"])
        for row in csv.DictReader(digests_csv.splitlines())
    ]
    text_rows = [
        (licence, text, None)
        for licence, text in sorted(set(_iter_catalogue_entries()))
    ]
    return create_lookup_table(
        spark, text_rows + digest_rows, "licence string, text string, digest string"
    )


def load_licence_files(spark: SparkSession, licence_dir: str) -> DataFrame:
    """Load a `licence` and `text` catalogue from a directory of files named after their licences, such as SPDX's.

    Projects often omit everything after "END OF TERMS AND CONDITIONS", so that truncated variant is included too.
    """
    name = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "").alias(
        "licence"
    )
    terms = F.regexp_replace("value", r"(?s)(?<=END OF TERMS AND CONDITIONS).*", "")
    texts = F.explode(F.array_distinct(F.array("value", terms))).alias("text")
    return spark.read.text(licence_dir, wholetext=True).select(name, texts)


def _iter_licence_names() -> Iterator[tuple[str, list[str]]]:
    yield from _LICENCE_NAMES.items()
    for family, (name, versions) in _VERSIONED_LICENCES.items():
        titles = [name, family, *([f"GNU {family}"] if name.startswith("GNU") else [])]
        for version in versions:
            variants = product(
                titles, ["", "v", "version"], {version, version.removesuffix(".0")}
            )
            yield f"{family}-{version}", list(map(" ".join, variants))
    for combination, (version, jurisdiction) in product(
        _CC_COMBINATIONS, _CC_VERSIONS.items()
    ):
        name = f"Creative Commons {'-'.join(map(_CC_CONDITIONS.get, combination.split('-')))} {version}"
        yield f"CC-{combination}-{version}", [name, f"{name} {jurisdiction}"]


def _iter_catalogue_entries() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    yield "Apache-2.0", _APACHE_HEADER
    yield "MPL-2.0", _MOZILLA_HEADER
    for family, work in product(["GPL", "LGPL", "AGPL"], ["program", "library"]):
        name, versions = _VERSIONED_LICENCES[family]
        for version in versions:
            header = _GNU_HEADER.format(
                work=work, name=name, version=version.removesuffix(".0")
            )
            yield f"{family}-{version}-or-later", header
    for licence, names in _iter_licence_names():
        titles = list(map(" ".join, product([licence, *names], ["", "License"])))
        yield licence, f"SPDX-License-Identifier: {licence}"
        yield from (
            (licence, " ".join(notice))
            for notice in product(
                _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES, titles
            )
        )
        licence_file = resources.files(__package__) / "licence_texts" / f"{licence}.txt"
        if licence_file.is_file():
            body = licence_file.read_text(encoding="utf-8")
            headings = [
                "",
                *map(" ".join, product(["", "The"], titles, ["", f"({licence})"])),
            ]
            yield from ((licence, f"{heading}\n\n{body}") for heading in headings)
