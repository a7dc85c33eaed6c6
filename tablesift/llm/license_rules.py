"""Recognise licences by the sequence of their sentences.

A text is cut into pieces and normalised.  A known licence sentence is found
where it begins and ends with a piece, also when it spans several: stops and line
ends may lie within ("free software: you can", "v. 2.0").  Rules then match the resulting sequence of identifiers in
their order, longer texts before short notices; a sentence serves one rule
only.  Only SQL functions run here.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesift.llm.columns import let, pack

# Identifier and normalised text of known licence sentences.  A star stands for up to
# twelve words, where licences name a holder or a program.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                 "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                 "the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software",
    "mit-short": "released under the mit license",
    "mit-under": "licensed under the mit license",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                 "hereby granted provided that the above copyright notice and this permission notice appear in all "
                 "copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met",
    "bsd-endorse": "neither the name of * nor the names of its contributors may be used to endorse "
                   "or promote products derived from this software without specific prior written permission",
    "apache-short": "licensed under the apache license version 2 0",
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-long": "licensed under the apache license version 2 0 the license",
    "gpl3-short": "this work is licensed under the gnu general public license version 3",
    "gpl-free": "* is free software you can redistribute it and or modify it under the terms of the gnu general public "
                "license as published by the free software foundation either version 3 of the license or at your option "
                "any later version",
    "gpl2-free": "* is free software you can redistribute it and or modify it under the terms of the gnu general public "
                 "license as published by the free software foundation either version 2 of the license or at your option "
                 "any later version",
    "lgpl3-free": "* is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
                  "public license as published by the free software foundation either version 3 of the license or at your "
                  "option any later version",
    "lgpl21-free": "* is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
                   "public license as published by the free software foundation either version 2 1 of the license or at "
                   "your option any later version",
    "agpl3-free": "* is free software you can redistribute it and or modify it under the terms of the gnu affero general "
                  "public license as published by the free software foundation either version 3 of the license or at your "
                  "option any later version",
    "mpl2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-nc-4": "licensed under cc by nc 4 0",
    "cc-by-sa-4": "licensed under cc by sa 4 0",
    "cc-by-4": "licensed under cc by 4 0",
}

# Licence and the sentences that declare it, in the order in which they apply.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorse"]),
    ("Apache-2.0", ["apache-long", "apache-use"]),
    ("BSD-2-Clause", ["bsd-grant"]),
    ("ISC", ["isc-grant"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-2.0-or-later", ["gpl2-free"]),
    ("LGPL-3.0-or-later", ["lgpl3-free"]),
    ("LGPL-2.1-or-later", ["lgpl21-free"]),
    ("AGPL-3.0-or-later", ["agpl3-free"]),
    ("GPL-3.0", ["gpl3-short"]),
    ("Apache-2.0", ["apache-short"]),
    ("MPL-2.0", ["mpl2"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-under"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
]

# Licences that a line "SPDX-License-Identifier: ..." can name.
SPDX_NAMES = sorted({name for name, _ in RULES} | {
    "GPL-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "AGPL-3.0-only", "0BSD", "BSL-1.0", "CC0-1.0",
    "EPL-2.0", "Unlicense", "Zlib"})
SPDX_LINE = r"(SPDX-License-Identifier:[^\n]*)"
SPDX = "spdx:"

# A piece ends at a stop followed by space, at an empty line, at the end of a
# comment, and where the next line begins with a capital.  Other line ends are
# layout, and so are the marks that begin the lines of a comment.
PIECE_END = r"(?<=[.!?:;])\s+|\*/|-->|\n(?=[^\p{L}\p{N}\n]*+(?:\n|\p{Lu}))"
COMMENT_WORD = r"(?m)^[ \t]*(?:dnl|rem|REM)[ \t]"


def normalize_sentence(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces between."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _plain(name: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", name.lower())


def sentence_ids(text: Column) -> Column:
    """Known licence sentences of a text in order, as identifiers; `spdx:` and the
    licence for a line that names it."""
    sentences = SENTENCES | {SPDX + name: f"spdx license identifier {_plain(name)}" for name in SPDX_NAMES}
    named = {name: s for name, s in sentences.items() if "*" in s}
    known = F.create_map(*[F.lit(x) for name, s in sentences.items() if name not in named for x in (s, name)])
    longest = [s.replace(" ", "[ |]").replace("*", r"[^ |]++(?:[ |][^ |]++){0,11}?")
               for s in sorted(sentences.values(), key=len, reverse=True)]
    pattern = r"(?<=\|)(?:" + "|".join(longest) + r")(?=\|)"
    apart = F.regexp_replace(F.regexp_replace(text, COMMENT_WORD, ""), SPDX_LINE, "\n\n$1\n\n")
    pieces = F.transform(F.split(apart, PIECE_END), normalize_sentence)
    joined = F.concat(F.lit("|"), F.array_join(F.array_remove(pieces, ""), "|"), F.lit("|"))

    def identify(found: Column) -> Column:
        sentence = F.translate(found, "|", " ")
        return F.coalesce(known[sentence], *[F.when(sentence.like(s.replace("*", "%")), name) for name, s in named.items()])

    # Every known licence has one of these words.
    return F.when(text.rlike(r"(?i)licen[sc]e|permission|permitted|copyright"),
                  F.transform(F.regexp_extract_all(joined, F.lit(pattern), F.lit(0)), identify))


def match_rules(ids: Column) -> Column:
    """Licences whose rule matches neighbouring identifiers, then those named by
    an SPDX line."""
    sentences = F.filter(ids, lambda x: ~x.startswith(SPDX))
    left, found = F.concat(F.lit("|"), F.array_join(F.transform(sentences, lambda x: F.concat(x, F.lit("|"))), "|")), []
    for name, sequence in RULES:
        pattern = "|" + "||".join(sequence) + "|"
        found.append(F.when(F.contains(left, F.lit(pattern)), F.lit(name)))
        left = F.replace(left, F.lit(pattern), F.lit("/"))
    named = F.transform(F.filter(ids, lambda x: x.startswith(SPDX)), lambda x: F.substring_index(x, ":", -1))
    return F.array_distinct(F.concat(F.array_compact(F.array(*found)), named))


def recognize_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Returns `doc` (the input row), `sentences` (identifiers of the licence
    sentences in order) and `licenses`; both are empty for texts without any and
    for null texts."""
    none = F.array().cast("array<string>")
    ids = F.coalesce(sentence_ids(F.col("doc")[text]), none)
    return (pack(docs).withColumn("sentences", ids)
            .withColumn("licenses", let(F.col("sentences"), lambda s: F.when(F.size(s) > 0, match_rules(s))
                                        .otherwise(none))))
