"""Licence detection by the phrases of licence names and licence texts.

Wrapped lines are joined, so a sentence ends at a full stop or a blank line.
Every known phrase of a sentence counts; the order in which a document's known
phrases appear is then matched against ordered licence rules.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from landlens.sources import tables


def _versioned(name: str, version: str) -> str:
    """A licence name with its version behind it or, as 'version 2 of the ...', before it."""
    published = "(?: as published by the free software foundation)?(?: either)?"
    return rf"(?:{name}){published}(?: ?v(?:ersion)? ?| )?{version}\b|version {version} of the (?:{name})"


_GPL = "gnu general public licen[cs]e(?: gpl)?|(?:gnu )?gpl"
_LGPL = "gnu (?:lesser|library) general public licen[cs]e(?: lgpl)?|(?:gnu )?lgpl"
_AGPL = "gnu affero general public licen[cs]e(?: agpl)?|(?:gnu )?agpl"
_CC = "(?:cc|creative commons)(?: licen[cs]e)? (?:by|attribution)"
_NC, _SA, _ND = " (?:nc|non ?commercial)", " (?:sa|share ?alike)", " (?:nd|no ?deriv(?:ative)?s(?: works)?)"

#: What makes a licence name a grant: names count only behind such words in the same sentence.
GRANT = (
    r"(?<!with a work )(?:licen[cs]e[sd]?|released|distributed?|redistributed?|available|published|provided|offered|shared|modify it)(?: \w+){0,8}? under"
    r"|subject to the terms|spdx licen[cs]e identifier|licen[cs]e(?= (?:mit|isc|apache|bsd|[al]?gpl|mpl|cc)\b)")

#: Names of licences over plain words, the longer name first where one starts with the other.
NAMES = {
    "mit-name": r"mit licen[cs]e|(?-i:MIT)\b",
    "isc-name": r"isc licen[cs]e|(?-i:ISC)\b",
    "apache-name": r"apache(?: software)?(?: licen[cs]e)?(?: version| v)? ?2(?: 0)?\b",
    "agpl3-name": _versioned(_AGPL, "3"),
    "lgpl21-name": _versioned(_LGPL, "2 1"),
    "lgpl2-name": _versioned(_LGPL, "2(?! 1)"),
    "lgpl3-name": _versioned(_LGPL, "3"),
    "gpl2-name": _versioned(_GPL, "2"),
    "gpl3-name": _versioned(_GPL, "3"),
    "mpl2-name": r"(?:mozilla public licen[cs]e|mpl)(?: mpl)?(?: ?v(?:ersion)?)? ?2(?: 0)?\b",
    "bsd2-name": r"bsd 2 clause|(?:2|two) clause bsd|simplified bsd",
    "bsd3-name": r"bsd 3 clause|(?:3|three) clause bsd|(?:new|modified) bsd licen[cs]e",
    "cc-by-nc-sa": _CC + _NC + _SA,
    "cc-by-nc-nd": _CC + _NC + _ND,
    "cc-by-nc": _CC + _NC,
    "cc-by-sa": _CC + _SA,
    "cc-by-nd": _CC + _ND,
    "cc-by": _CC + r"\b",
    "cc0": r"cc0|creative commons zero",
}

#: Phrases of licence texts, which count wherever they stand.
PHRASES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": r"the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice",
    "as-is": r"software is provided (?:by (?:\w+ ){1,60}?)?as is",
    "apache-use": r"you may not use this file except in compliance with the licen[cs]e",
    "apache-text": r"apache licen[cs]e version 2 0 january 2004",
    "gpl3-text": r"gnu general public licen[cs]e version 3 29 june 2007",
    "gpl2-text": r"gnu general public licen[cs]e version 2 june 1991",
    "lgpl3-text": r"gnu lesser general public licen[cs]e version 3 29 june 2007",
    "lgpl21-text": r"gnu lesser general public licen[cs]e version 2 1 february 1999",
    "agpl3-text": r"gnu affero general public licen[cs]e version 3 19 november 2007",
    "mpl2-text": r"^mozilla public licen[cs]e version 2 0$",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advert": r"all advertising materials mentioning features or use of this software",
    "bsd-endorse": r"may (?:not )?be used to endorse or promote products",
    "all-rights": r"all rights reserved",
}

#: Licences and the phrases that must appear in this order, with others between them unless a
#: comma joins two; every rule that matches counts.
RULES = [
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("ISC", ["isc-name"]),
    ("ISC", ["isc-grant", "as-is"]),
    ("Apache-2.0", ["apache-(?:name|text)"]),
    ("GPL-3.0", ["gpl3-(?:name|text)"]),
    ("GPL-2.0", ["gpl2-(?:name|text)"]),
    ("LGPL-3.0", ["lgpl3-(?:name|text)"]),
    ("LGPL-2.1", ["lgpl21-(?:name|text)"]),
    ("LGPL-2.0", ["lgpl2-name"]),
    ("AGPL-3.0", ["agpl3-(?:name|text)"]),
    ("MPL-2.0", ["mpl2-(?:name|text)"]),
    ("BSD-2-Clause", ["bsd2-name"]),
    ("BSD-3-Clause", ["bsd3-name"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary,as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary,bsd-endorse"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary,bsd-advert,bsd-endorse"]),
    ("CC-BY", ["cc-by"]),
    ("CC-BY-SA", ["cc-by-sa"]),
    ("CC-BY-ND", ["cc-by-nd"]),
    ("CC-BY-NC", ["cc-by-nc"]),
    ("CC-BY-NC-SA", ["cc-by-nc-sa"]),
    ("CC-BY-NC-ND", ["cc-by-nc-nd"]),
    ("CC0-1.0", ["cc0"]),
]
#: Copyright lines above an open licence often end in these words, so they count only where no licence is found.
RESERVED, PROPRIETARY = "all-rights", "proprietary"

#: A full stop before white space ("2.0" and "v. 2" stay whole), or a line without letters and digits.
SENTENCE_END = re.compile(r"(?<!\bv)[.!?]+(?=\s|$)|(?:\r\n|\n|\r(?!\n))[^\w\r\n]*(?=[\r\n])", re.I)
#: Every known phrase has one of these, so only such texts are read.
SIGNAL = r"(?i)licen[cs]|permission|redistribut|copyright|software|endorse|rights reserved|creative|cc0|cc.by|gpl|mpl|apache|bsd|\bmit\b|\bisc\b"

_KNOWN = re.compile(r"\b(?:" + "|".join(f"({p})" for p in [*PHRASES.values(), *NAMES.values(), GRANT]) + ")", re.I)
_IDS = [*PHRASES, *NAMES, None]


def known_phrases(text: str) -> list[str]:
    """The known phrases of a text in order; a name counts if its sentence grants something before it."""
    found = []
    for sentence in SENTENCE_END.split(text):
        granted = False
        for match in _KNOWN.finditer(re.sub(r"[\W_]+", " ", sentence).strip()):
            name = _IDS[match.lastindex - 1]
            if name is None:
                granted = True
            elif granted or name in PHRASES:
                found.append(name)
    return found


@F.pandas_udf(ArrayType(StringType()))
def _phrases(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: known_phrases(t) if t else [])


def find_licences(docs: DataFrame) -> DataFrame:
    """Add ``sentence_ids``, the known licence phrases in order, and ``licences``, the sorted names of all rules met.

    Null and empty texts have neither; both columns are then empty arrays.
    """
    found = docs.withColumn("sentence_ids", _phrases(F.when(F.col("text").rlike(SIGNAL), F.col("text"))))
    order = F.concat(F.lit(","), F.array_join("sentence_ids", ","), F.lit(","))
    met = F.array(*[
        F.when(order.rlike("," + ",(?:.*,)?".join(phrases) + ","), F.lit(name))
        for name, phrases in RULES
    ])
    named = found.withColumn("licences", F.array_sort(F.array_distinct(F.array_compact(met))))
    reserved = (F.size("licences") == 0) & F.array_contains("sentence_ids", RESERVED)
    return named.withColumn("licences", F.when(reserved, F.array(F.lit(PROPRIETARY))).otherwise(F.col("licences")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or contains."""
    docs = tables.read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_licences(docs).select("doc_id", "sentence_ids", "licences")
