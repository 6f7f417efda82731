"""Find licence statements in texts by ordered signature rules.

A text is reduced to lower-case words. Each rule has a keyword that all its matches hold; a cheap
test for it decides whether the rule's regular expression is worth a try. Rules have priorities: a
detection that lies inside another one of at least its priority is suppressed, so "Apache License"
within a full Apache 2.0 notice does not count as a licence of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeed.session import ship_package

# Licence label, keyword that every mention holds, name as a pattern over words, SPDX identifier as words.
LICENSES = (
    ("apache-1.1", "apache", "apache (?:software )?license (?:version )?1 1", "apache 1 1"),
    ("apache-2.0", "apache", "apache (?:software )?license (?:version )?(?:v2|2)(?: 0)?", "apache 2 0"),
    ("mit", "mit", "mit (?:style )?license", "mit"),
    ("mit", "expat", "expat (?:style )?license", None),
    ("mit", "x11", "x11 (?:style )?license", None),
    ("mit-0", "mit", "mit no attribution(?: license)?", "mit 0"),
    ("gpl-1.0", "general public", "(?:gnu )?general public license (?:version |v)1(?: 0)?", "gpl 1 0(?: only| or later)?"),
    ("gpl-2.0", "general public", "(?:gnu )?general public license (?:version |v)2(?: 0)?", "gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "general public", "(?:gnu )?general public license (?:version |v)3(?: 0)?", "gpl 3 0(?: only| or later)?"),
    ("lgpl", "general public", "(?:gnu )?(?:lesser|library) general public license", "lgpl"),
    ("lgpl-2.0", "general public", "(?:gnu )?library general public license (?:version |v)2(?: 0)?", "lgpl 2 0(?: only| or later)?"),
    ("lgpl-2.1", "general public", "(?:gnu )?lesser general public license (?:version |v)2 1", "lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "general public", "(?:gnu )?lesser general public license (?:version |v)3(?: 0)?", "lgpl 3 0(?: only| or later)?"),
    ("agpl", "general public", "(?:gnu )?affero general public license", "agpl"),
    ("agpl-3.0", "general public", "(?:gnu )?affero general public license (?:version |v)3(?: 0)?", "agpl 3 0(?: only| or later)?"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation license", "gfdl 1 [123](?: only| or later)?"),
    ("bsd", "bsd", "bsd (?:style )?license", "bsd"),
    ("0bsd", "bsd", "(?:bsd )?zero clause bsd(?: license)?", "0bsd"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: license)?", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: license)?", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?", "bsd 4 clause"),
    ("isc", "isc", "isc license", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)? license", "zlib"),
    ("libpng", "libpng", "libpng license", "libpng 2 0"),
    ("boost-1.0", "boost", "boost software license(?: version 1 0)?", "bsl 1 0"),
    ("mpl-1.1", "mozilla", "mozilla public license (?:version |v)?1 1", "mpl 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license (?:version |v)?2(?: 0)?", "mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse public license (?:version |v)?1(?: 0)?", "epl 1 0"),
    ("epl-2.0", "eclipse", "eclipse public license (?:version |v)?2(?: 0)?", "epl 2 0"),
    ("cddl-1.0", "common development", "common development and distribution license(?: (?:version )?1 0)?", "cddl 1 0"),
    ("cpl-1.0", "common public", "common public license(?: (?:version )?1 0)?", "cpl 1 0"),
    ("eupl-1.2", "european union", "european union public licen[cs]e(?: (?:version |v)?1 2)?", "eupl 1 2"),
    ("artistic-1.0", "artistic", "artistic license(?: (?:version )?1 0)?", "artistic 1 0"),
    ("artistic-2.0", "artistic", "artistic license (?:version )?2(?: 0)?", "artistic 2 0"),
    ("afl-3.0", "academic free", "academic free license(?: (?:version |v)?3 0)?", "afl 3 0"),
    ("osl-3.0", "open software", "open software license(?: (?:version |v)?3 0)?", "osl 3 0"),
    ("ms-pl", "microsoft", "microsoft public license", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal license", "ms rl"),
    ("ofl-1.1", "open font", "(?:sil )?open font license(?: (?:version )?1 1)?", "ofl 1 1"),
    ("psf-2.0", "python", "python(?: software foundation)? license(?: version 2)?", "psf 2 0|python 2 0"),
    ("php-3.01", "php", "php license(?: (?:version |v)?3 01)?", "php 3 01"),
    ("ruby", "ruby", "ruby license", "ruby"),
    ("openssl", "openssl", "openssl license", "openssl"),
    ("postgresql", "postgresql", "postgresql license", "postgresql"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa open source license", "ncsa"),
    ("unlicense", "unlicense", "(?:the )?unlicense", "unlicense"),
    ("wtfpl", "what the fuck", "do what the fuck you want to public license", "wtfpl"),
    ("cecill", "cecill", "cecill(?: [bc])?(?: free software)? license", "cecill 2 1"),
    ("bsl-1.1", "business source", "business source license(?: 1 1)?", "busl 1 1"),
    ("sspl-1.0", "server side", "server side public license(?: (?:version )?1)?", "sspl 1 0"),
    ("elastic-2.0", "elastic", "elastic license(?: 2 0)?", "elastic 2 0"),
    ("odbl-1.0", "open database", "open database license(?: (?:version |v)?1 0)?", "odbl 1 0"),
    ("odc-by-1.0", "open data commons", "open data commons attribution license(?: (?:version |v)?1 0)?", "odc by 1 0"),
    ("pddl-1.0", "public domain dedication", "(?:open data commons )?public domain dedication and license", "pddl 1 0"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?", "cc0 1 0"),
    ("cc-by", "cc by", "cc by(?: [1234] [05])?", "cc by [1234] [05]"),
    ("cc-by-sa", "cc by sa", "cc by sa(?: [1234] [05])?", "cc by sa [1234] [05]"),
    ("cc-by-nd", "cc by nd", "cc by nd(?: [1234] [05])?", "cc by nd [1234] [05]"),
    ("cc-by-nc", "cc by nc", "cc by nc(?: [1234] [05])?", "cc by nc [1234] [05]"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa(?: [1234] [05])?", "cc by nc sa [1234] [05]"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd(?: [1234] [05])?", "cc by nc nd [1234] [05]"),
    ("cc-by", "creative commons", "creative commons attribution(?: [1234] [05])?(?: international| generic| unported)?(?: public)? license", None),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike(?: [1234] [05])?(?: international| generic| unported)?(?: public)? license", None),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(?:ative)?s(?: [1234] [05])?(?: international| generic| unported)?(?: public)? license", None),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial(?: [1234] [05])?(?: international| generic| unported)?(?: public)? license", None),
    ("cc-by-nc-sa", "creative commons", "creative commons attribution non ?commercial share ?alike(?: [1234] [05])?(?: international| generic| unported)?(?: public)? license", None),
    ("cc-by-nc-nd", "creative commons", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1234] [05])?(?: international| generic| unported)?(?: public)? license", None),
)

# Licence label, keyword, telling sentence of its text, reduced to words.
SENTENCES = (
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "substantial portions", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("isc", "hereby granted", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("apache-2.0", "limitations under", "see the license for the specific language governing permissions and limitations under the license"),
    ("apache-2.0", "in compliance", "you may not use this file except in compliance with the license"),
    ("bsd", "source and binary", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse or promote", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("gpl", "free software foundation", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "free software foundation", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "free software foundation", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", "affirmer", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("wtfpl", "what the fuck", "you just do what the fuck you want to"),
    ("public-domain", "public domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("public-domain", "public domain", "this work is in the public domain"),
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
    ("proprietary", "confidential", "proprietary and confidential"),
)

# Plain phrases that are always reported, and their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

GRANT = "(?:licensed|released|distributed|published|available|provided|offered|covered) (?:[^ ]+ ){0,3}?(?:under|by) (?:[^ ]+ ){0,5}?"

# Words are digits, letters and everything beyond ASCII; all other characters divide them.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

DETECTIONS = "array<struct<rule:string,label:string,first_word:bigint,last_word:bigint,priority:int,suppressed:boolean>>"


@dataclass(frozen=True)
class Rule:
    kind: str
    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_words`` and ``detections`` in the order of their places.

    A detection names its rule's kind, the licence, its first and last word (from 0), its priority
    (1 to 100) and whether a larger one suppresses it. A NULL or empty text has no words and no
    detections. Repeated rows are scanned alike; an empty table gives no rows; other columns are
    not read.
    """

    ship_package(docs.sparkSession)

    @F.pandas_udf(f"n_words bigint, detections {DETECTIONS}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([scan_text(text) for text in texts], columns=["n_words", "detections"])

    found = scan(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    return docs.select(F.col(id_col), found.alias("found")).select(id_col, "found.*")


@lru_cache(maxsize=1)
def signature_rules() -> tuple[Rule, ...]:
    """Every rule, the strongest first."""
    rules = [_rule("phrase", label, phrase, phrase, 40) for phrase, label in PHRASES]
    rules += [_rule("sentence", *sentence, 90) for sentence in SENTENCES]
    for label, keyword, name, identifier in LICENSES:
        rules.append(_rule("name", label, keyword, name, 60))
        rules.append(_rule("grant", label, keyword, GRANT + f"(?P<name>{name})", 80))
        if identifier:
            rules.append(_rule("identifier", label, "spdx license identifier", f"spdx license identifier (?:{identifier})", 100))
    return tuple(sorted(rules, key=lambda rule: -rule.priority))


@lru_cache(maxsize=1)
def rule_keywords() -> frozenset[bytes]:
    return frozenset(rule.keyword for rule in signature_rules())


def _rule(kind: str, label: str, keyword: str, pattern: str, priority: int) -> Rule:
    return Rule(kind, label, keyword.encode(), re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode()), priority)


def scan_text(text: bytes) -> tuple[int, list[dict]]:
    words = text.translate(TO_WORDS).split()
    joined = b" ".join(words)
    present = {keyword for keyword in rule_keywords() if keyword in joined}
    if not present:
        return len(words), []
    found = []
    for rule in signature_rules():
        if rule.keyword in present:
            found += [(m.start(), m.end(), rule, _name_start(m)) for m in rule.pattern.finditer(joined)]
    if not found:
        return len(words), []
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    found.sort(key=lambda d: (d[0], -d[1], -d[2].priority, d[3]))  # of equal spans, the longest name first
    firsts = np.searchsorted(spaces, [d[0] for d in found]).tolist()
    lasts = np.searchsorted(spaces, [d[1] for d in found]).tolist()
    return len(words), [
        {"rule": r.kind, "label": r.label, "first_word": a, "last_word": b, "priority": r.priority, "suppressed": hidden}
        for (_, _, r, _), a, b, hidden in zip(found, firsts, lasts, suppressed(found))
    ]


def _name_start(match: re.Match) -> int:
    """Where the licence's own name begins, behind words such as "licensed under the"."""
    return match.start("name") if "name" in match.re.groupindex else match.start()


def suppressed(found: list[tuple[int, int, Rule, int]]) -> list[bool]:
    """Which detections lie inside another of at least their priority; they come by start, longest first."""
    reach: dict[int, int] = {}  # priority: furthest end so far
    out = []
    for _, end, rule, _ in found:
        out.append(any(end <= far for priority, far in reach.items() if priority >= rule.priority))
        reach[rule.priority] = max(reach.get(rule.priority, 0), end)
    return out
