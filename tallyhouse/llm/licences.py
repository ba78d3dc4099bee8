"""Detect licences by matching digests of normalised text.

Normalisation removes differences in case, punctuation, layout, copyright lines and spelling. The result is hashed and
joined to the digests of known licence texts and notices. A match must cover a whole document, source file header
comment, paragraph or line, so a licence with a changed or added clause, or prose that only mentions a licence, does not
match it. Only built-in Spark functions are used, and only matches are shuffled.
"""

from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import skew_join, digest, text_key, text_or_empty
from tallyhouse.operators.frames import alias_columns
from tallyhouse.sources.files import Scratch, materialize

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)
# Maximum number of known digests to broadcast. Larger catalogues use a shuffle join.
MAX_BROADCAST_DIGESTS = 1_000_000

# Maps each SPDX identifier to its category, followed by the aliases used in notices.
_LICENCES = {
    "0BSD": ("permissive", "BSD Zero Clause License", "Zero-Clause BSD"),
    "AGPL-3.0": (
        "copyleft",
        "GNU Affero General Public License, version 3",
        "GNU AGPLv3",
        "AGPLv3",
    ),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC0-1.0": ("public_domain", "CC0 1.0 Universal", "CC0"),
    "GFDL-1.2": ("copyleft", "GNU Free Documentation License, Version 1.2"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, Version 1.3"),
    "GPL-1.0": ("copyleft", "GNU General Public License, version 1"),
    "GPL-2.0": (
        "copyleft",
        "GNU General Public License, version 2",
        "GNU GPLv2",
        "GPLv2",
    ),
    "GPL-3.0": (
        "copyleft",
        "GNU General Public License, version 3",
        "GNU GPLv3",
        "GPLv3",
    ),
    "GPL-3.0-or-later": ("copyleft", "GNU General Public License, version 3 or later"),
    "ISC": ("permissive", "ISC License"),
    "LGPL-2.0": ("copyleft", "GNU Library General Public License, version 2"),
    "LGPL-2.1": (
        "copyleft",
        "GNU Lesser General Public License, version 2.1",
        "GNU LGPLv2.1",
        "LGPLv2.1",
    ),
    "LGPL-3.0": (
        "copyleft",
        "GNU Lesser General Public License, version 3",
        "GNU LGPLv3",
        "LGPLv3",
    ),
    "MIT": ("permissive", "MIT License", "MIT License (MIT)"),
    "MPL-1.1": (
        "copyleft",
        "Mozilla Public License, version 1.1",
        "Mozilla Public License 1.1",
    ),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
    ),
    "Unlicense": ("public_domain",),
    "Zlib": ("permissive", "zlib License"),
}
# Precomputed `licence_digests` of the published texts of long licences, with and without any appendix.
_LONG_TEXT_DIGESTS = {
    "Apache-2.0": (
        "3f7cc0ed37dbe5392f5f4a28a0089d88",
        "e5e77b16b9d4aba02c189d1cf1d1a047",
    ),
    "CC0-1.0": ("e1847f67e87342fb4027e384b7916d28",),
    "GFDL-1.2": ("14cf50c3121553a0668b55598691bd44",),
    "GFDL-1.3": ("096688847403a3114d09f0610187636a",),
    "GPL-1.0": ("43a2aede284c1490d2525de198f986a7", "b9137337ed5a8dfd98e79769ae02ed70"),
    "GPL-2.0": ("8b138a773c38c52fde763521cd3a56b9", "d8cea4d4f2876529460ef4f8e5c5a0ee"),
    "GPL-3.0": ("3dbd1fb3cbdab580a0e25f50ea1bbd6e", "894e8564582e0a7f4af52c4d53f41b48"),
    "LGPL-2.0": (
        "8c4c8e6b295f20556cc0d2ba4e2515ea",
        "a8c68c146edace0ba39a1cfd62a515de",
    ),
    "LGPL-2.1": (
        "b5b7f0e53b5d0cb31166db6eec298f0b",
        "ee9b76cea32c902fd70e3018c492245e",
    ),
    "LGPL-3.0": ("3fd8c609ab9d50abd8cf8a51de58489c",),
    "MPL-1.1": ("8537e3640c4086e271b3b8850cbffbcb",),
    "MPL-2.0": ("3786ffc54dcf46e2c838ef07476b01f4",),
}
# The text after this marker explains how to apply the licence and is often omitted.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# A one-sentence notice is one option from each group, then a licence name, then an optional "license".
_NOTICE_PREFIX_PARTS = (
    ("", "This work is", "This file is", "This project is", "This software is"),
    ("licensed", "released", "distributed", "available"),
    ("under", "under a", "under the", "under the terms of the"),
)
_ALL_RIGHTS_RESERVED = "All rights reserved."
# Maps equivalent spellings in licence texts to their canonical form.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}
# Matches, after any comment markers: "copyright" with a symbol, year or placeholder, the symbol alone, or "(c)" with
# a year. Does not match before a fill-in blank, where the line is part of a template in the licence text itself.
_COPYRIGHT_LINE = r"(?:copyright[ \t:]*(?:\(c\)|[©\d<\[])|©|\(c\)[ \t]*\d{4})(?!\s*_).*"
_COMMENT_MARKS = r"/*#;%!<>\-"
# Strip list numbers anywhere in a line, since their position depends on line wrapping. Keep version numbers.
_NUMBERING = r"\(?(?:\d{1,2}|[a-z])[.)](?!\S)"
_LIST_NUMBER = (
    rf"(?<!\S)(?={_NUMBERING})(?<!version[\s{_COMMENT_MARKS}]{{1,20}}){_NUMBERING}"
)
_LINE_PREFIX = rf"[ \t{_COMMENT_MARKS}]*+"
_IGNORED = rf"(?m)^{_LINE_PREFIX}{_COPYRIGHT_LINE}|{_LIST_NUMBER}"
# A copyright notice wraps onto the next line if it has no holder yet, or ends with a comma or a joining word,
# and the next line contains only years, names and addresses.
_JOINING_WORD = "and|by|of|the"
_INCOMPLETE_NOTICE_LINE = rf"(?:(?i:copyright|\(c\)|[©\d \t,:-])++|.*(?:[,&]|\b(?:{_JOINING_WORD})))[ \t\r]*+\n"
_HOLDER_WORD = rf"(?:[\p{{Lu}}\d&(][^\s:]*+|<\S++|[^\s@]++@\S++|contributors|others?|{_JOINING_WORD})(?!\S)[ \t]*+"
_HOLDERS = (
    rf"(?=.*[\p{{Ll}}\d])(?:{_HOLDER_WORD}){{1,30}}(?:{_ALL_RIGHTS_RESERVED}?[ \t]*)?$"
)
_WRAPPED_NOTICE = rf"(?m)^{_LINE_PREFIX}(?=(?i:{_COPYRIGHT_LINE}))(?:{_INCOMPLETE_NOTICE_LINE}{_LINE_PREFIX}(?={_HOLDERS}))++.*"
# A source file's header comment: one block comment, or consecutive line comments with the same marker.
_HEADER = r"\A\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(#|//|--|;|%)[^\n]*+(?:\n[ \t]*+\1[^\n]*+)*+)"
_SHEBANG_LINE = r"\A#!.*"


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue (`licence`, `category`, `text`) of notices and full texts with optional titles."""
    full_texts = {
        path.name: path.read_text("utf-8")
        for path in (files(__package__) / "licence_texts").iterdir()
    }
    entries = [("LicenseRef-All-Rights-Reserved", "proprietary", _ALL_RIGHTS_RESERVED)]
    for licence, (category, *aliases) in _LICENCES.items():
        variants = [
            *product(*_NOTICE_PREFIX_PARTS, [licence, *aliases], ["", "license"])
        ]
        variants.append(("SPDX-License-Identifier:", licence))
        if body := full_texts.get(f"{licence}.txt"):
            variants += product(
                ["", *aliases, *(f"The {name}" for name in aliases)],
                ["", _ALL_RIGHTS_RESERVED],
                [body],
            )
        entries += [(licence, category, " ".join(parts)) for parts in variants]
    return spark.createDataFrame(
        pa.table(list(zip(*entries)), names=["licence", "category", "text"])
    )


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue from a directory with one text file per licence, named by its SPDX-style identifier.

    Licences that are not built in get the category `unlisted`.
    """
    category_map = F.create_map(
        *(
            F.lit(value)
            for name, entry in _LICENCES.items()
            for value in (name, entry[0])
        )
    )
    licence = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    category = F.coalesce(F.try_element_at(category_map, licence), F.lit("unlisted"))
    return spark.read.text(path, wholetext=True).select(
        *alias_columns(licence=licence, category=category, text="value")
    )


def licence_digests(catalogue: DataFrame) -> DataFrame:
    """Return the `licence`, `category` and canonical `digest` of each catalogue text, with and without its appendix."""
    text = text_or_empty()
    without_appendix = F.concat(
        F.substring_index(text, _END_OF_TERMS, 1), F.lit(_END_OF_TERMS)
    )
    variants = F.when(
        text.contains(_END_OF_TERMS), F.array(text, without_appendix)
    ).otherwise(F.array(text))
    digests = catalogue.select(
        "licence", "category", F.explode(variants).alias("form")
    ).select(
        "licence",
        "category",
        _canonical_digest(_normalise_lines(F.col("form"))).alias("digest"),
    )
    return digests.filter(
        F.col("licence").isNotNull() & (F.col("digest") != digest(F.lit("")))
    ).distinct()


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Add the sorted `licences` found in each document, the strictest `licence_category` and the `licence_scope`.

    The scope is `document` if the whole text matches, and `part` if its header comment, paragraphs or lines match.
    Matches nested in a matched document or header are ignored. If nothing matches, as for empty or null text,
    `licences` is empty and the other two columns are null. Identical texts get identical results.

    `catalogue` has the same schema as `known_licences`. Entries with a null licence or no alphanumeric text are
    ignored, and an unlisted category is treated as the strictest. The default catalogue is `known_licences` plus the
    full texts of the Apache, CC0, GNU and Mozilla licences.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        known_digests = scratch.keep(
            _built_in_digests(spark)
            if catalogue is None
            else licence_digests(catalogue)
        )
        matches = _build_candidate_digests(docs).join(
            (
                F.broadcast(known_digests)
                if known_digests.count() <= MAX_BROADCAST_DIGESTS
                else known_digests
            ),
            "digest",
        )
        licences_by_text = materialize(_aggregate_matches(matches))
    return skew_join(docs, text_key(), licences_by_text).withColumn(
        "licences", F.coalesce("licences", F.array())
    )


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _normalise_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and list numbers, and keep only letters, digits and newlines."""
    cleaned = _replace(F.regexp_replace(F.lower(text), _IGNORED, ""), "&", "and")
    return F.regexp_replace(_replace(cleaned, " ", ""), r"[^a-z\n\p{L}\p{N}]+", "")


def _canonical_digest(normalised_lines: Column) -> Column:
    canonical = _replace(normalised_lines, "\n", "")
    for variant, replacement in _SPELLING_VARIANTS.items():
        canonical = _replace(
            canonical, variant.replace(" ", ""), replacement.replace(" ", "")
        )
    return digest(canonical)


def _built_in_digests(spark: SparkSession) -> DataFrame:
    precomputed_rows = [
        {
            "licence": licence,
            "category": _LICENCES[licence][0],
            "digest": bytes.fromhex(hex_digest),
        }
        for licence, hex_digests in _LONG_TEXT_DIGESTS.items()
        for hex_digest in hex_digests
    ]
    return licence_digests(known_licences(spark)).unionByName(
        spark.createDataFrame(pa.Table.from_pylist(precomputed_rows))
    )


def _build_candidate_digests(docs: DataFrame) -> DataFrame:
    """Return a `digest` for each full text, header, line and paragraph, with its location in `place`."""

    def build_variants(text: Column, normalised: Column | str) -> Column:
        without_notices = F.nullif(F.regexp_replace(text, _WRAPPED_NOTICE, ""), text)
        return F.array(normalised, _normalise_lines(without_notices))

    def split_lines_and_paragraphs(col_name: str) -> Column:
        paragraphs = F.when(
            F.col(col_name).contains("\n\n"), F.split(col_name, "\n\n")
        ).otherwise(F.array())
        return F.concat(F.split(col_name, "\n"), paragraphs)

    texts = docs.select(
        *alias_columns(
            key=text_key(),
            text=text_or_empty(),
            comment=F.regexp_extract(text_or_empty(), _HEADER, 0),
        )
    )
    header = F.regexp_replace("comment", _SHEBANG_LINE, "")
    body = F.substr("text", F.length("comment") + 1)
    normalised_texts = texts.select(
        "*",
        *alias_columns(header=_normalise_lines(header), body=_normalise_lines(body)),
    )
    candidates_by_location = {
        "document": build_variants(F.col("text"), F.concat("header", "body")),
        "header": build_variants(header, "header"),
        "in_header": split_lines_and_paragraphs("header"),
        "in_body": split_lines_and_paragraphs("body"),
    }
    candidate_map = F.map_from_arrays(
        F.lit(list(candidates_by_location)), F.array(*candidates_by_location.values())
    )
    candidates = normalised_texts.select(
        "key", F.explode(candidate_map).alias("place", "parts")
    ).withColumn("part", F.explode("parts"))
    # Make the digest non-nullable so the join does not add a null filter that would compute it twice.
    return candidates.select(
        "key",
        "place",
        F.coalesce(_canonical_digest(F.col("part")), F.lit(b"")).alias("digest"),
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Aggregate to one row per text, ignoring matches (e.g. "All rights reserved") in a matched document or header."""
    strictness_rank = F.array_position(
        F.lit(list(reversed(CATEGORIES))), F.col("category")
    )
    match_struct = F.struct(strictness_rank, "category", "licence", "place")
    matches_by_text = matches.groupBy("key").agg(
        F.collect_set(match_struct).alias("found")
    )
    has_document_match, has_header_match = (
        F.array_contains("found.place", location) for location in ("document", "header")
    )

    def is_top_level(match: Column) -> Column:
        return F.when(has_document_match, match["place"] == "document").otherwise(
            ~has_header_match | (match["place"] != "in_header")
        )

    return matches_by_text.withColumn(
        "counted", F.filter("found", is_top_level)
    ).select(
        "key",
        *alias_columns(
            licence_scope=F.when(has_document_match, "document").otherwise("part"),
            licences=F.sort_array(F.array_distinct("counted.licence")),
            licence_category=F.array_min("counted")["category"],
        ),
    )
