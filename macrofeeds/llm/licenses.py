"""Detect license notices and full texts using templates with optional and variable regions.

The scan is a single pass over the texts with no shuffle. See `templates` for the markup syntax.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    greatest,
    lit,
    size,
    sort_array,
)

from macrofeeds.llm import ragged
from macrofeeds.llm.license_texts import LICENSE_TEXTS
from macrofeeds.llm.tables import read_documents
from macrofeeds.llm.templates import Automaton
from macrofeeds.llm.texts import ALPHANUMERIC_ALPHABET, TokenizedTexts, apply_text_udf


class LicenseTemplate(NamedTuple):
    """A text pattern that identifies the license `label`. `base` matches are reported separately."""

    label: str
    markup: str
    base: bool = False


BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license", base=True),
    LicenseTemplate("apache-2", "Apache License, version 2", base=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", base=True),
)

_LICENSED_UNDER = "{licensed|licenced|released|distributed|published|available} under [the terms of] [the|a]"
_PUBLISHED_BY_FSF = "[as published by the Free Software Foundation] [either]"
_CC_VERSION = "{1.0|2.0|2.5|3.0|4.0|license|licence}"

# Notices and opening clauses of common licenses, worded as in their published texts.
NOTICES = (
    LicenseTemplate("mit", f"{_LICENSED_UNDER} {{MIT|Expat}} {{license|licence}}"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of <work:12> "
        "to deal in the {Software|Materials|Work} without restriction",
    ),
    LicenseTemplate(
        "apache-2",
        f"{_LICENSED_UNDER} Apache [Software] [License] [Version] {{2|v2}} [0] [License]",
    ),
    LicenseTemplate("apache-2", "apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use [of <work:6>] in source and binary forms, with or without "
        "modification, {are|is} permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "bsd", f"{_LICENSED_UNDER} [new|modified|simplified] [{{2|3}}-clause] BSD"
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and[/or] distribute this software for any purpose with "
        "or without fee is hereby granted",
    ),
    *(
        LicenseTemplate(
            f"{family}-{version}",
            f"{{GNU {qualifier} General Public License [{family}] {_PUBLISHED_BY_FSF} "
            f"{{version {version}|v{version}}} | {_LICENSED_UNDER} [GNU] "
            f"{{{family} [version] {version}|{family} v{version}|{family}v{version}}}}}",
        )
        for family, qualifier, versions in (
            ("gpl", "", (2, 3)),
            ("lgpl", "{Lesser|Library}", (2, 3)),
            ("agpl", "Affero", (3,)),
        )
        for version in versions
    ),
    LicenseTemplate("mpl-2", "Mozilla Public License, [v.|version] 2.0"),
    LicenseTemplate("epl", "Eclipse Public License [v.|version] {1.0|2.0|v1.0|v2.0}"),
    LicenseTemplate("bsl-1", "Boost Software License, [Version] 1.0"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    *(
        LicenseTemplate(
            label, f"{{{label}|Creative Commons Attribution {terms}}} {_CC_VERSION}"
        )
        for label, terms in (
            ("cc-by", ""),
            ("cc-by-sa", "{ShareAlike|Share Alike}"),
            ("cc-by-nd", "{NoDerivatives|NoDerivs}"),
            ("cc-by-nc", "{NonCommercial|Non-Commercial}"),
            ("cc-by-nc-sa", "{NonCommercial|Non-Commercial} {ShareAlike|Share Alike}"),
            ("cc-by-nc-nd", "{NonCommercial|Non-Commercial} {NoDerivatives|NoDerivs}"),
        )
    ),
    LicenseTemplate(
        "cc0", f"{{CC0 1.0|Creative Commons {{Zero|CC0}}|{_LICENSED_UNDER} CC0}}"
    ),
    LicenseTemplate(
        "all-rights-reserved", "[Copyright <year and holder:10>] All rights reserved"
    ),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {label}")
        for label in "mit apache-2 bsd isc gpl-2 gpl-3 lgpl-2 lgpl-3 agpl-3 mpl-2 unlicense".split()
    ),
)

# A notice only references a license. These labels mean its complete, unmodified text is present.
FULL_TEXTS = tuple(
    LicenseTemplate(f"{name}-full-text", text) for name, text in LICENSE_TEXTS.items()
)

TEMPLATES = BASE_PHRASES + NOTICES + FULL_TEXTS

_SCAN_SCHEMA = (
    "struct<n_words: long, n_matched: long, "
    "matches: array<struct<label: string, base: boolean, start: long, end: long>>>"
)


def find_license_matches(
    text: Column | str = "text", templates: Sequence[LicenseTemplate] = TEMPLATES
) -> Column:
    """Scan the full text and return a struct of `n_words`, `n_matched` and `matches`.

    Words are runs of ASCII letters, digits and non-ASCII characters; `n_matched` counts the words
    covered by a match. Each match has its template's `label` and `base`, plus zero-based word
    offsets `start` and `end` (exclusive). Each template yields its longest match at every start
    position, so matches may overlap; matches with the same start follow template order. A null or
    empty text has no words and no matches. The result depends only on the text, so duplicate rows
    get identical results regardless of other columns.
    """
    automaton = Automaton([template.markup for template in templates])
    labels = pa.array([template.label for template in templates], pa.string())
    is_base = np.array([template.base for template in templates], bool)

    def scan(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, ALPHANUMERIC_ALPHABET)
        spans = automaton.find(words)
        match_bounds = np.searchsorted(spans.starts, words.bounds)
        doc_offsets = words.bounds[ragged.owners(match_bounds)]
        is_matched = np.zeros(len(words.starts), bool)
        is_matched[ragged.concat_ranges(spans.starts, spans.ends - spans.starts)] = True
        fields = {
            "label": labels.take(spans.templates),
            "base": is_base[spans.templates],
            "start": spans.starts - doc_offsets,
            "end": spans.ends - doc_offsets,
        }
        matches = ragged.to_arrow(
            pa.record_batch(fields).to_struct_array(), match_bounds
        )
        return pa.record_batch(
            {
                "n_words": words.sizes,
                "n_matched": words.count(is_matched),
                "matches": matches,
            }
        ).to_struct_array()

    return apply_text_udf(scan, _SCAN_SCHEMA, text)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document. `score` is the fraction of words matched."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    scanned = read_documents(spark, data_dir).select(
        "doc_id", find_license_matches().alias("scan")
    )
    base_matches = F.filter("scan.matches", lambda match: match["base"])
    return scanned.select(
        "doc_id",
        "scan.n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("scan.matches")).alias("labels"),
        (col("scan.n_matched") / greatest("scan.n_words", lit(1))).alias("score"),
    )
