"""Tests for licence detection on equivalent variants and near misses. All copyright holders are fictional."""

import textwrap
from importlib import resources
from pathlib import Path

import pytest

from skyledger.llm import jobs
from skyledger.llm.licence_catalogue import (
    ALL_RIGHTS_RESERVED,
    load_known_licences,
    load_licence_files,
)
from skyledger.llm.licences import compute_canonical_digests, scan_licences
from skyledger.sources.dataset import read_table
from tests.llm.support import assert_extra_columns_preserved, generate_text, table
from tests.support import assert_same_rows, collect_as_dicts, collect_as_tuples

FIELDS = "doc_id long, text string"
SYSTEM_LICENCES = Path("/usr/share/common-licenses")


def read_licence_text(licence: str) -> str:
    return (
        resources.files("skyledger.llm") / "licence_texts" / f"{licence}.txt"
    ).read_text()


def test_detects_licence_variants_and_ignores_near_misses(spark):
    mit = read_licence_text("MIT")
    bsd = read_licence_text("BSD-3-Clause")
    british_mit = (
        mit.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and ", " & ")
    )
    bulleted_bsd = (
        bsd.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR")
    )
    cases = [
        (
            f"The MIT License (MIT)\n\nCopyright (c) 2019-2024 Nobody Inc.\n\n{mit}",
            ["MIT"],
            True,
        ),
        (british_mit.upper().replace("\n", "\r\n"), ["MIT"], True),
        (textwrap.indent(f"© Some One\n{mit}", " * "), ["MIT"], True),
        *[(textwrap.fill(mit, width), ["MIT"], True) for width in range(20, 80)],
        *[
            (textwrap.fill(bsd, width), ["BSD-3-Clause"], True)
            for width in range(20, 80)
        ],
        (
            f"Copyright Nobody Ltd. All rights reserved.\n\n{bulleted_bsd}",
            ["BSD-3-Clause"],
            True,
        ),
        (read_licence_text("BSD-2-Clause"), ["BSD-2-Clause"], True),
        (read_licence_text("0BSD"), ["0BSD"], True),
        (mit.replace("free of charge", "for a fee"), [], False),
        (f"{mit}\nThe Software shall not be used on Sundays.", [], False),
        (
            f"{generate_text(1, 50_000)}\n// SPDX-License-Identifier: Apache-2.0\n{generate_text(2, 9)}",
            ["Apache-2.0"],
            False,
        ),
        (
            "Intro\n\nThis work is licensed under a Creative Commons\nAttribution 4.0 Licence.",
            ["CC-BY-4.0"],
            False,
        ),
        (
            "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.",
            ["CC-BY-NC-4.0", "MIT"],
            False,
        ),
        (
            "Text\nCopyright 2020 Nobody. All rights reserved.\n",
            [ALL_RIGHTS_RESERVED],
            False,
        ),
        ("This is not released under the MIT License.", [], False),
        ("Copyright 2020 Nobody", [], False),
        *[
            ("", [], False),
            (None, [], False),
            ("Licensed under GPLv3", ["GPL-3.0"], True),
        ]
        * 2,
    ]
    rows = collect_as_dicts(
        scan_licences(
            table(spark, [(None, case[0]) for case in cases], FIELDS),
            load_known_licences(spark),
        )
    )
    assert_same_rows(
        [(row["text"], row["licences"], row["is_licence_text"]) for row in rows], cases
    )
    assert_extra_columns_preserved(rows)


def test_scans_with_custom_catalogue(spark, as_if_huge):
    entries = [
        ("B", "Do as you like."),
        ("A", "do as you like"),
        ("C", "..."),
        ("D", None),
        (None, "Other"),
    ]
    catalogue_df = table(spark, entries, "licence string, text string")
    docs_df = table(spark, [(1, "DO AS YOU LIKE!"), (2, "Other"), (3, "")], FIELDS)
    assert_same_rows(
        scan_licences(docs_df, catalogue_df).select("doc_id", "licences"),
        [(1, ["A", "B"]), (2, []), (3, [])],
    )
    assert scan_licences(docs_df, catalogue_df.limit(0)).count() == 3
    assert scan_licences(docs_df.limit(0), catalogue_df).isEmpty()


def test_text_and_digest_catalogues_give_same_matches(spark, tmp_path):
    terms = "Share it with a friend.\nEND OF TERMS AND CONDITIONS"
    (tmp_path / "Friendly-1.0.txt").write_text(f"{terms}\nHow to apply it.\n")
    licences_df = load_licence_files(spark, str(tmp_path))
    docs_df = table(
        spark,
        enumerate(
            [terms.lower(), f"{terms} How to apply it", "Share it with a friend."]
        ),
        FIELDS,
    )
    for catalogue_df in (licences_df, compute_canonical_digests(licences_df)):
        result_df = scan_licences(docs_df, catalogue_df).select("doc_id", "licences")
        assert_same_rows(
            result_df, [(0, ["Friendly-1.0"]), (1, ["Friendly-1.0"]), (2, [])]
        )


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="needs the licence texts that Debian installs"
)
def test_matches_long_licences_by_digest(spark):
    licence_by_file = {
        "Apache-2.0": "Apache-2.0",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "MPL-2.0": "MPL-2.0",
    }
    cases = []
    for file_name, licence in licence_by_file.items():
        text = (SYSTEM_LICENCES / file_name).read_text(encoding="utf-8")
        variant = text.replace(
            "[yyyy] [name of copyright owner]", "2024 Nobody"
        ).replace("License", "Licence")
        cases += [
            (text, [licence]),
            (variant.replace("\n", "\r\n"), [licence]),
            (text.replace(" not ", " "), None),
        ]
    result_df = scan_licences(
        table(spark, [(None, text) for text, _ in cases], FIELDS),
        load_known_licences(spark),
    )
    assert_same_rows(
        result_df.selectExpr("text", "IF(is_licence_text, licences, NULL)"), cases
    )


def test_job_matches_exact_line_search_for_notices(spark, medium_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    docs = collect_as_tuples(
        read_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            [licence for line, licence in notices.items() if line in text.split("\n")],
        )
        for doc_id, text in docs
    ]
    assert any(licences for _, licences in expected)
    assert_same_rows(
        jobs.licence_scan(spark, medium_dir).select("doc_id", "licences"), expected
    )
