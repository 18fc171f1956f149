"""Tests for license matching and inheritance. All files and copyright holders are fictional."""

import math
import textwrap

import pytest

from pixelgrove.llm.license_templates import (
    GRANTS,
    ALL_RIGHTS_RESERVED,
    standard_templates,
)
from pixelgrove.llm.licenses import LicenseMatcher, scan_licenses
from tests.llm.support import corpus, sort_rows, generate_text, collect_sorted_rows

FILES_SCHEMA = "path string, text string"
MATCHER = LicenseMatcher(standard_templates())


def format_license_header(text: str) -> str:
    notice = (
        f"Copyright 2031 Nobody Ltd.\nAll rights reserved.\n\n{textwrap.fill(text, 70)}"
    )
    return (
        textwrap.indent(notice, " * ", lambda line: True)
        + "\nint main() { return 0; }\n"
    )


def test_every_template_matches_in_wrapped_header_comment():
    for name, text in standard_templates():
        assert MATCHER.best_match(format_license_header(text), 0.7) == (
            name,
            pytest.approx(1),
        )


@pytest.mark.parametrize(
    "text, name",
    [
        (GRANTS["MIT"].replace("Software", "Library", 2).replace("merge, ", ""), "MIT"),
        ("# This file is licenced under the Apache Licence, version 2.0", "Apache-2.0"),
        ("All rights reserved.", ALL_RIGHTS_RESERVED),
        ("The pilot lost a license and had no permission to go on.", None),
        (generate_text(50, 1), None),
    ],
)
def test_matches_reworded_notices_but_not_unrelated_text(text, name):
    assert (MATCHER.best_match(text, 0.7) or [None])[0] == name


def test_cosine_similarity_matches_manual_calculation():
    matcher = LicenseMatcher([("A", "license one"), ("B", "license two")])
    shared_idf = math.log(1 + 2 / 2)
    rare_idf = math.log(1 + 2 / 1)
    template_norm = math.hypot(shared_idf, rare_idf, rare_idf)
    notice_norm = math.hypot(shared_idf, 2 * rare_idf, rare_idf, rare_idf)
    expected = (shared_idf**2 + 2 * rare_idf**2 + rare_idf**2) / (
        template_norm * notice_norm
    )
    assert matcher.best_match("License one one", 0.1) == ("A", pytest.approx(expected))


def test_files_inherit_from_nearest_license_file(spark):
    mit = GRANTS["MIT"]
    gpl = GRANTS["GPL-3.0"]
    own = "own"
    trailing_notice = f"{generate_text(50_000, 1)}\nLicensed under CC BY-NC 4.0."
    cases = [
        ("a/LICENSE", mit, "MIT", own, "a/LICENSE"),
        ("a/LICENSE.md", "See the other file.", "MIT", "inherited", "a/LICENSE"),
        ("a/b/c/d.py", None, "MIT", "inherited", "a/LICENSE"),
        ("a/b/c/d.py", None, "MIT", "inherited", "a/LICENSE"),
        (
            "a/b/license.py",
            format_license_header(gpl),
            "GPL-3.0",
            own,
            "a/b/license.py",
        ),
        ("a/b/long.txt", trailing_notice, "CC-BY-NC-4.0", own, "a/b/long.txt"),
        ("a/v/copying", gpl, "GPL-3.0", own, "a/v/copying"),
        ("a/v/licence.txt", mit, "MIT", own, "a/v/licence.txt"),
        ("a/v/x/y.c", "", "GPL-3.0", "inherited", "a/v/copying"),
        ("a/w/LICENSE", "Ask us first.", None, "inherited", "a/w/LICENSE"),
        ("a/w/z.c", "code", None, "inherited", "a/w/LICENSE"),
        ("ab/e.py", "code", None, "none", None),
        ("top.txt", "text", None, "none", None),
        (None, "text", None, "none", None),
        (None, mit, "MIT", own, None),
    ]
    result_df = scan_licenses(corpus(spark, [case[:2] for case in cases], FILES_SCHEMA))
    actual = collect_sorted_rows(
        result_df, "path", "license", "origin", "license_path", "directory"
    )
    assert actual == sort_rows(
        (path, *expected, "extra") for path, _, *expected in cases
    )


def test_root_license_and_empty_table(spark):
    files = corpus(
        spark, [("LICENSE", GRANTS["ISC"]), ("x", ""), ("deep/er/y", "")], FILES_SCHEMA
    )
    assert collect_sorted_rows(scan_licenses(files), "license") == [("ISC",)] * 3
    assert scan_licenses(files.limit(0)).isEmpty()
