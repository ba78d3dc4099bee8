"""Tests that licence detection ignores formatting and requires the full text. Copyright holders are fictional."""

import re
import textwrap
from collections import Counter
from importlib.resources import files
from pathlib import Path

import pytest

from tallyhouse.llm.licences import read_catalogue, scan_licences
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    identities,
    numbered,
    records,
)

MIT, BSD = (
    (files("tallyhouse.llm") / "licence_texts" / f"{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause")
)
NO_LICENCE = ([], None, None)
CASES = {
    f"The MIT License (MIT)\n\nCopyright (c) 2031 Ann Example\n\n{MIT}": (
        ["MIT"],
        "permissive",
        "document",
    ),
    textwrap.indent(
        textwrap.fill(MIT.upper().replace("SUBLICENSE", "SUB-LICENCE"), 33), " * "
    ): (
        ["MIT"],
        "permissive",
        "document",
    ),
    "© Example Ltd\r\nAll rights reserved.\r\n"
    + BSD.replace("HOLDER ", "OWNER ").replace("2. ", "(b) "): (
        ["BSD-3-Clause"],
        "permissive",
        "document",
    ),
    MIT.replace("without restriction", "with restriction"): NO_LICENCE,
    MIT + "The Software shall be used for good.": NO_LICENCE,
    "Nobody said it was released under the MIT License, did they?": NO_LICENCE,
    "Copyright 2031 Ann Example": NO_LICENCE,
    "words\n" * 50_000
    + "Licensed under CC BY-NC 4.0.\n# SPDX-License-Identifier: MIT": (
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
        "part",
    ),
    "Intro\n\nThis work is licenced under the GNU\nGeneral Public Licence, version 3.\n \nMore": (
        ["GPL-3.0"],
        "copyleft",
        "part",
    ),
    "# Licensed under the GNU General Public License, version\n# 2. ": (
        ["GPL-2.0"],
        "copyleft",
        "document",
    ),
    "A poem.\nAll rights reserved.": (
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
        "part",
    ),
}
WRAPPED_NOTICES = {
    f"Copyright (c) 2029, 2030,\n 2031\n\tThe Regents of Example College.  All rights reserved.\n\n{BSD}": (
        ["BSD-3-Clause"],
        "permissive",
        "document",
    ),
    f"© 2031 Ann Example <ann@example.com> and\r\nother contributors\r\n{MIT}": (
        ["MIT"],
        "permissive",
        "document",
    ),
    f"Copyright 2031\n{MIT}": (["MIT"], "permissive", "document"),
    f"Copyright 2031 Ann Example,\nnot for commercial use.\n\n{MIT}": NO_LICENCE,
    f"Copyright 2031\nNOT FOR COMMERCIAL USE\n\n{MIT}": NO_LICENCE,
    f"Copyright 2031 Ann Example\nNot For Commercial Use\n\n{MIT}": NO_LICENCE,
    "Copyright " + "2031, " * 20_000 + "\nAnn Example," * 20_000: NO_LICENCE,
}
SOURCE_FILES = {
    f"/*\n * Copyright (c) 2031\n *   Ann Example\n * All rights reserved.\n{textwrap.indent(BSD, ' * ')} */\nint x;": (
        ["BSD-3-Clause"],
        "permissive",
        "part",
    ),
    "#!/bin/sh\n# "
    + MIT.replace("\n", "\r\n# ")
    + "\nexit\n# Licensed under CC BY-NC 4.0.": (
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
        "part",
    ),
    "// "
    + MIT.replace("\n", "\n// ")
    + "\n#include <stdio.h>": (["MIT"], "permissive", "part"),
    f"<!-- {MIT} --><html></html>": (["MIT"], "permissive", "part"),
    f"/* {MIT} The Software shall be used for good. */ int x;": NO_LICENCE,
    "-- words\n" * 50_000
    + "-- SPDX-License-Identifier: ISC\nSELECT 1": (["ISC"], "permissive", "part"),
    "/* never closed " * 50_000: NO_LICENCE,
}


def get_licence_fields(row):
    return row["licences"], row["licence_category"], row["licence_scope"]


def rewrap_paragraphs(text, width):
    """Rewrap paragraphs to `width`, leaving copyright lines intact."""
    segments = re.split(r"(?m)(\n\n|^ *Copyright [(\[].*)", text)
    segments[::2] = [
        textwrap.fill(paragraph, width, break_long_words=False)
        for paragraph in segments[::2]
    ]
    return "\n".join(segments)


@pytest.mark.parametrize(
    "cases", [CASES, WRAPPED_NOTICES, SOURCE_FILES], ids=["plain", "wrapped", "source"]
)
def test_detects_known_licence_texts_and_notices(spark, cases):
    rows = numbered(cases) * 2 + EDGE_CASE_ROWS
    actual = records(scan_licences(make_corpus_df(spark, rows)))
    assert identities(actual) == Counter(rows)
    assert [get_licence_fields(row) for row in actual] == [
        cases.get(row["text"], NO_LICENCE) for row in actual
    ]


def test_supports_custom_catalogue(spark):
    catalogue = spark.sql(
        "FROM VALUES ('House', 'in_house', 'Ours & ours alone.'), ('Blank', NULL, '...'), (NULL, NULL, NULL) "
        "AS known(licence, category, text) SELECT *"
    )
    actual = records(
        scan_licences(
            make_corpus_df(spark, numbered(["OURS and ours alone", "", MIT])), catalogue
        )
    )
    assert {row["doc_id"]: get_licence_fields(row) for row in actual} == {
        0: (["House"], "in_house", "document"),
        1: NO_LICENCE,
        2: NO_LICENCE,
    }
    assert records(scan_licences(make_corpus_df(spark, []), catalogue)) == []


def test_reads_catalogue_from_text_files(spark, tmp_path):
    terms = "Use it kindly.\nEND OF TERMS AND CONDITIONS"
    (tmp_path / "MIT.txt").write_text(MIT)
    (tmp_path / "Kind-1.0.txt").write_text(f"{terms}\nHow to apply it.")
    texts = [MIT, terms, f"{terms} How to apply it", f"{terms} But pay first."]
    actual = records(
        scan_licences(
            make_corpus_df(spark, numbered(texts)), read_catalogue(spark, str(tmp_path))
        )
    )
    custom_licence_fields = (["Kind-1.0"], "unlisted", "document")
    assert {row["doc_id"]: get_licence_fields(row) for row in actual} == {
        0: (["MIT"], "permissive", "document"),
        1: custom_licence_fields,
        2: custom_licence_fields,
        3: NO_LICENCE,
    }


def test_detects_long_licences_from_system_files(spark):
    folder = Path("/usr/share/common-licenses")
    licence_by_filename = {
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    }
    licence_by_filename |= {
        name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    if not all((folder / name).exists() for name in licence_by_filename):
        pytest.skip("This system has no copies of the common licences.")
    expected = {}
    for name, licence in licence_by_filename.items():
        text = (folder / name).read_text()
        without_appendix = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        reformatted_texts = [
            textwrap.indent(text.upper(), "# "),
            rewrap_paragraphs(text, 41),
            rewrap_paragraphs(text, 9_999),
        ]
        expected |= dict.fromkeys(
            [text, without_appendix, *reformatted_texts], [licence]
        )
        expected[text.replace(" not ", " ", 1)] = []
    actual = records(scan_licences(make_corpus_df(spark, numbered(expected))))
    assert {
        row["doc_id"]: row["licences"] if row["licence_scope"] == "document" else []
        for row in actual
    } == dict(enumerate(expected.values()))
