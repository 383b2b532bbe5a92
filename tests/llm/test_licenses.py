"""Test license detection on the file headers and license files of a synthetic source tree."""

import math
import textwrap

import pytest

from tallyhouse.llm.license_templates import PROPRIETARY, TEMPLATES
from tallyhouse.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tests.llm.texts import (
    RandomTextGenerator,
    sort_rows,
    collect_sorted_rows,
    with_clashing_columns,
)
from tests.support import make_df


def make_files_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "doc_id long, path string, text string", rows)
    )


def as_comment_header(license_text):
    lines = [
        "Copyright (c) 2020 A. Nobody.",
        *textwrap.wrap(" ".join(license_text.split())),
    ]
    return "".join(f"# {line}\n" for line in lines) + "\nimport os\n"


def test_classifies_licenses_and_inherits_from_nearest_directory(spark, capsys):
    prose = RandomTextGenerator(0).prose(50_000)
    license_texts = dict(TEMPLATES)
    cases = [
        ("a/LICENSE.txt", license_texts["MIT"], "MIT", "a/LICENSE.txt"),
        ("a/x.py", None, "MIT", "a/LICENSE.txt"),
        ("./a//b/c/y.py", "A driving licence is needed.", "MIT", "a/LICENSE.txt"),
        ("a/v/COPYING", license_texts["GPL-2.0"], "GPL-2.0", "a/v/COPYING"),
        ("a/v/w/z.c", "", "GPL-2.0", "a/v/COPYING"),
        (
            "a/v/own.txt",
            f"{prose}\nReleased under the MIT Licence.",
            "MIT",
            "a/v/own.txt",
        ),
        ("a/odd/license", "Do as you please.", UNKNOWN_LICENSE, "a/odd/license"),
        ("a/odd/x.py", prose, UNKNOWN_LICENSE, "a/odd/license"),
        ("ab/x.py", "", None, None),
        ("t/LICENSE-1", license_texts["ISC"], "ISC", "t/LICENSE-1"),
        ("t/LICENSE-2", license_texts["ISC"], "ISC", "t/LICENSE-2"),
        ("t/x", "", "ISC", "t/LICENSE-2"),
        (
            "s/b.c",
            f"All rights reserved.\n\n{license_texts['BSD-3-Clause']}",
            "BSD-3-Clause",
            "s/b.c",
        ),
        ("s/x.c", "© 2020 Nobody Inc. All Rights Reserved", PROPRIETARY, "s/x.c"),
        (None, "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", None),
        (None, None, None, None),
        *[
            (f"h/{n}", as_comment_header(text), name, f"h/{n}")
            for n, (name, text) in enumerate(TEMPLATES)
        ],
    ]
    rows = [*enumerate(cases), (1, cases[1]), (None, cases[1])]
    result_df = scan_licenses(
        make_files_df(spark, [(doc_id, *case[:2]) for doc_id, case in rows])
    )
    assert collect_sorted_rows(result_df.drop("similarity")) == sort_rows(
        (doc_id, path, name, source_path, source_path not in (path, None))
        for doc_id, (path, _, name, source_path) in rows
    )
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_cosine_similarity_and_root_license_inheritance(spark):
    templates = [("A", "licensed freely"), ("B", "licensed never")]
    rows = [(1, "LICENSE", "Licensed freely here"), (2, "deep/er/file", None)]
    # The text shares "licensed", "freely" and their bigram with template A, and adds one unigram
    # and one bigram.
    dot_product = math.log(3 / 2) ** 2 + 2 * math.log(3) ** 2
    cosine = pytest.approx(math.sqrt(dot_product / (dot_product + 2)), abs=1e-6)
    result_df = scan_licenses(make_files_df(spark, rows), templates).select(
        "doc_id", "license", "similarity"
    )
    assert collect_sorted_rows(result_df) == [(1, "A", cosine), (2, "A", cosine)]


def test_detects_custom_template_with_nonstandard_wording(spark):
    license_text = "Do whatever you want with this stuff."
    rows = [
        (1, "x.py", as_comment_header(license_text)),
        (2, "y.py", "Whatever happens, happens."),
    ]
    result_df = scan_licenses(
        make_files_df(spark, rows), [*TEMPLATES, ("Own", license_text)]
    )
    assert collect_sorted_rows(result_df.select("doc_id", "license")) == [
        (1, "Own"),
        (2, None),
    ]


def test_empty_input(spark):
    assert collect_sorted_rows(scan_licenses(make_files_df(spark, []))) == []
