"""Licence statements in texts, found by ordered signature rules.

Texts are scanned as lower-case words. Each rule is a pattern over the words with a label,
a confidence and a keyword; a rule runs only on texts that hold its keyword. Rules stand in
order of priority. A detection that lies inside one of an earlier rule is suppressed, so
"cc by" is not reported where "cc by nc" stands. Exact phrases are never suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Licence label, keyword that every form of its name holds, and its names as word patterns.
LICENSES = (
    ("mit", "mit", "(?:the )?(?:mit|expat)(?: x11)? licen[sc]e"),
    ("apache-2", "apache", "(?:the )?apache(?: software)?(?: licen[sc]e)?(?: version| v)? ?2(?: 0)?"),
    ("apache-1", "apache", "(?:the )?apache(?: software)?(?: licen[sc]e)?(?: version| v)? ?1(?: [01])?"),
    ("agpl-3", "affero", "(?:the )?gnu affero general public licen[sc]e(?: version| v)? ?3(?: 0)?"),
    ("agpl", "affero", "(?:the )?(?:gnu )?affero general public licen[sc]e"),
    ("lgpl-3", "lesser", "(?:the )?gnu lesser general public licen[sc]e(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lesser", "(?:the )?gnu lesser general public licen[sc]e(?: version| v)? ?2 1"),
    ("lgpl", "lesser", "(?:the )?(?:gnu )?lesser general public licen[sc]e"),
    ("gpl-3", "general public", "(?:the )?(?:gnu )?general public licen[sc]e(?: version| v)? ?3(?: 0)?"),
    ("gpl-2", "general public", "(?:the )?(?:gnu )?general public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("gpl", "general public", "(?:the )?(?:gnu )?general public licen[sc]e"),
    ("gpl-3", "gpl", "(?:the )?(?:gnu )?gpl ?(?:version |v)?3(?: 0)?"),
    ("gpl-2", "gpl", "(?:the )?(?:gnu )?gpl ?(?:version |v)?2(?: 0)?"),
    ("bsd-2", "bsd", "(?:the )?(?:simplified|2 clause|two clause) bsd(?: licen[sc]e)?"),
    ("bsd-3", "bsd", "(?:the )?(?:new|modified|revised|3 clause|three clause) bsd(?: licen[sc]e)?"),
    ("bsd-4", "bsd", "(?:the )?(?:original|4 clause|four clause) bsd(?: licen[sc]e)?"),
    ("bsd", "bsd", "(?:the |a )?bsd(?: style)? licen[sc]e"),
    ("mpl-2", "mozilla", "(?:the )?mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", "(?:the )?mozilla public licen[sc]e(?: version| v)? ?1 1"),
    ("epl-2", "eclipse", "(?:the )?eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("epl-1", "eclipse", "(?:the )?eclipse public licen[sc]e(?: version| v)? ?1(?: 0)?"),
    ("cddl", "common development", "(?:the )?common development and distribution licen[sc]e"),
    ("isc", "isc", "(?:the )?isc licen[sc]e"),
    ("zlib", "zlib", "(?:the )?zlib(?: libpng)? licen[sc]e"),
    ("boost-1", "boost", "(?:the )?boost software licen[sc]e"),
    ("artistic-2", "artistic", "(?:the )?artistic licen[sc]e(?: version| v)?(?: 2(?: 0)?)?"),
    ("eupl", "european union", "(?:the )?european union public licen[sc]e"),
    ("python-2", "python", "(?:the )?python software foundation licen[sc]e"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "(?:the )?wtfpl"),
    ("ofl-1.1", "open font", "(?:the )?(?:sil )?open font licen[sc]e"),
    ("odbl", "open data", "(?:the )?open (?:data commons )?(?:open )?database licen[sc]e"),
    ("cc0", "cc0", "(?:the )?(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc", "cc by(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative commons", "(?:the |a )?creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc-sa", "creative commons", "(?:the |a )?creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons", "(?:the |a )?creative commons attribution non ?commercial"),
    ("cc-by-sa", "creative commons", "(?:the |a )?creative commons attribution share ?alike"),
    ("cc-by", "creative commons", "(?:the |a )?creative commons attribution"),
)

# How a licence is invoked, the clearest first: pattern around its name, and confidence.
SIGNATURES = (
    ("spdx licen[sc]e identifier {name}", 1.0),
    ("(?:re)?licen[sc]ed (?:to you )?under (?:the terms of )?{name}", 0.98),
    ("(?:released|distributed|published|available|provided|covered|governed) (?:under|by) (?:the terms of )?{name}", 0.95),
    ("subject to (?:the terms of )?{name}", 0.9),
    ("under (?:the terms (?:and conditions )?of )?{name}", 0.85),
    ("{name}", 0.7),
)

# Sentences of the licence texts themselves, which need not name the licence: label, keyword
# and words. Where licences share a sentence, the one with more conditions stands first.
TEXTS = (
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "substantial portions", "the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software"),
    ("boost-1", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("isc", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?: provided that the above copyright notice and this permission notice appear in all copies)?"),
    ("bsd-4", "advertising materials", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsd-3", "endorse or promote", "neither the names? of (?:[^ ]+ ){1,20}may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted(?: provided that the following conditions are met)?"),
    ("bsd", "redistributions", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "redistributions", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"),
    ("apache-2", "perpetual", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works of"),
    ("apache-2", "compliance with the license", "you may not use this file except in compliance with the license"),
    ("agpl-3", "remote network", "remote network interaction use with the gnu general public license"),
    ("gpl-3", "propagate", "you may make run and propagate covered works that you do not convey without conditions so long as your license otherwise remains in force"),
    ("gpl-2", "verbatim copies", "you may copy and distribute verbatim copies of the program s source code as you receive it in any medium"),
    ("lgpl-2.1", "verbatim copies", "you may copy and distribute verbatim copies of the library s complete source code as you receive it in any medium"),
    ("lgpl-3", "additional permissions", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license supplemented by the additional permissions listed below"),
    ("mpl-2", "source code form", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("zlib", "plainly marked", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck", "you just do what the fuck you want to"),
    ("python-2", "python alone", "to reproduce analyze test perform and or display publicly prepare derivative works distribute and otherwise use python alone or in any derivative version"),
    ("ofl-1.1", "font software", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("cc0", "affirmer", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders all of affirmer s copyright and related rights"),
)

# Statements that name no licence.
NOTICES = (
    ("all-rights-reserved", "all rights reserved", "all rights reserved", 0.6),
    ("public-domain", "public domain", "(?:released (?:in)?to|dedicated to|in) the public domain", 0.7),
    ("proprietary", "proprietary", "(?:confidential and proprietary|proprietary and confidential)", 0.7),
)


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    confidence: float
    phrase: bool = False


def _rule(label: str, keyword: str, words: str, confidence: float, phrase: bool = False) -> Rule:
    return Rule(label, keyword.encode(), re.compile(f"(?<= )(?:{words})(?= )".encode()), confidence, phrase)


def signature_rules() -> list[Rule]:
    """All rules in order of priority: phrases, sentences of licence texts, then each way to
    invoke each licence."""
    rules = [_rule(label, phrase, phrase, 1.0, True) for phrase, label in PHRASES.items()]
    rules += [_rule(label, key, words, 0.95) for label, key, words in TEXTS]
    rules += [_rule(label, key, form.format(name=name), sure) for form, sure in SIGNATURES for label, key, name in LICENSES]
    return rules + [_rule(*notice) for notice in NOTICES]


RULES = signature_rules()
KEYWORDS = sorted({rule.keyword.split()[0] for rule in RULES})

# Bytes of words stay, A-Z as a-z; all others become spaces. Bytes from 0x80 on belong to words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 0x80 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def find_licenses(text: bytes) -> tuple[int, list[tuple[int, int, str, float, bool]]]:
    """The number of words of a UTF-8 text and its detections in word order: first word, end
    word, label, confidence, and whether it is an exact phrase."""
    spaced = text.translate(_WORD_BYTES)
    words = spaced.split()
    if not any(key in spaced for key in KEYWORDS):
        return len(words), []
    line = b" " + b" ".join(words) + b" "
    matches = [(match.span(), rule) for rule in RULES if rule.keyword in line for match in rule.pattern.finditer(line)]
    if not matches:
        return len(words), []
    word_starts = list(accumulate((len(word) + 1 for word in words), initial=1))
    reach: dict[int, int] = {}  # for each word, the last end of the detections kept so far that cover it
    found = []
    for (start, end), rule in matches:
        first, after = bisect_left(word_starts, start), bisect_left(word_starts, end + 1)
        if rule.phrase or reach.get(first, 0) < after:
            found.append((first, after, rule.label, rule.confidence, rule.phrase))
            reach.update((word, max(after, reach.get(word, 0))) for word in range(first, after))
    return len(words), sorted(found, key=lambda x: x[:2])


SCAN_SCHEMA = "id long, n_words long, found array<struct<first:long,end:long,label:string,confidence:double,phrase:boolean>>"
_FOUND = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("confidence", pa.float64()), ("phrase", pa.bool_())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.name for field in _FOUND.value_type]
    for batch in batches:
        results = [find_licenses(text or b"") for text in batch.column(1).to_pylist()]
        found = pa.array([[dict(zip(names, row)) for row in rows] for _, rows in results], _FOUND)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in results], pa.int64()), found], names=["id", "n_words", "found"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, found) for every document: its licence statements with their places.

    Null and empty texts have no words and no detections. Repeated rows and null ids are
    scanned like others; other columns are ignored.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(_scan, SCAN_SCHEMA)
