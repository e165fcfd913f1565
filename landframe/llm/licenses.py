"""License notices found by ordered rules.

A text is read as lower-case words. Three set phrases always count. Beyond them, rules for
each license and version run from the most telling wording (an SPDX tag) to the vaguest (the
bare name). A rule's expression is only tried on texts that hold all its keywords, and a find
that lies inside the find of an earlier rule is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from landframe.llm.texts import Places, per_document, plain_words

#: Phrase and label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label: names in words, versions ("" for none), SPDX tag without version.
LICENSES = {
    "agpl": (["gnu affero general public", "affero general public", "agpl"], ["1 0", "3 0", "3", ""], "agpl"),
    "lgpl": (["gnu lesser general public", "lesser general public", "gnu library general public", "lgpl"], ["2 0", "2 1", "3 0", "2", "3", ""], "lgpl"),
    "gpl": (["gnu general public", "gnu gpl", "gpl"], ["1 0", "2 0", "3 0", "2", "3", ""], "gpl"),
    "apache": (["apache software", "apache"], ["1 0", "1 1", "2 0", "2", ""], "apache"),
    "mpl": (["mozilla public", "mpl"], ["1 0", "1 1", "2 0", "2", ""], "mpl"),
    "epl": (["eclipse public", "epl"], ["1 0", "2 0", "2", ""], "epl"),
    "cddl": (["common development and distribution", "cddl"], ["1 0", "1 1", ""], "cddl"),
    "eupl": (["european union public", "eupl"], ["1 1", "1 2", ""], "eupl"),
    "bsd": (["bsd 2 clause", "bsd 3 clause", "bsd 4 clause", "simplified bsd", "new bsd", "bsd"], [""], "bsd"),
    "mit": (["mit", "expat", "x11"], [""], "mit"),
    "isc": (["isc"], [""], "isc"),
    "zlib": (["zlib"], [""], "zlib"),
    "boost": (["boost software"], ["1 0", ""], "bsl"),
    "artistic": (["artistic", "perl artistic"], ["1 0", "2 0", ""], "artistic"),
    "cc0": (["creative commons zero", "cc0"], ["1 0", ""], "cc0"),
    "cc-by-nc-nd": (["creative commons attribution noncommercial noderivatives", "cc by nc nd"], ["2 0", "3 0", "4 0", ""], "cc by nc nd"),
    "cc-by-nc-sa": (["creative commons attribution noncommercial sharealike", "cc by nc sa"], ["2 0", "3 0", "4 0", ""], "cc by nc sa"),
    "cc-by-nc": (["creative commons attribution noncommercial", "cc by nc"], ["2 0", "3 0", "4 0", ""], "cc by nc"),
    "cc-by-nd": (["creative commons attribution noderivatives", "cc by nd"], ["2 0", "3 0", "4 0", ""], "cc by nd"),
    "cc-by-sa": (["creative commons attribution sharealike", "cc by sa"], ["2 0", "3 0", "4 0", ""], "cc by sa"),
    "cc-by": (["creative commons attribution", "cc by"], ["2 0", "3 0", "4 0", ""], "cc by"),
    "odbl": (["open database", "odbl"], ["1 0", ""], "odbl"),
    "ofl": (["sil open font", "open font"], ["1 0", "1 1", ""], "ofl"),
    "unlicense": (["the unlicense"], [""], "unlicense"),
    "wtfpl": (["do what the fuck you want to public", "wtfpl"], ["2", ""], "wtfpl"),
}
#: Wording, keyword beside the words of the name or tag and how telling it is; N: name, T: tag, V: version.
WORDINGS = [
    (r"spdx license identifier T(?: V)?(?: only| or later)?", "spdx", 1.0),
    (r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?N(?: license| licence)?(?: version | v ?| |v)V", "under", 0.95),
    (r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?N(?: license| licence)", "under", 0.9),
    (r"N(?: license| licence)(?: version | v ?| )V", "license", 0.9),
    (r"NvV", "", 0.8),
    (r"N(?: license| licence)", "license", 0.8),
]
OTHER = [
    (r"permission is hereby granted free of charge to any person obtaining a copy", "hereby", "mit", 0.95),
    (r"redistribution and use in source and binary forms with or without modification are permitted", "redistribution", "bsd", 0.95),
    (r"this program is free software you can redistribute it and or modify it under the terms of the gnu", "redistribute", "gpl", 0.95),
    (r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "hereby", "isc", 0.95),
    (r"this is free and unencumbered software released into the public domain", "unencumbered", "unlicense", 0.95),
    (r"creativecommons org licenses by(?: (?:nc|nd|sa))*(?: [0-9] 0)?", "creativecommons", "creative-commons", 0.9),
    (r"(?:released|dedicated) (?:in)?to the public domain", "domain", "public-domain", 0.8),
    (r"copyright (?:c )?(?:19|20)[0-9]{2}", "copyright", "copyright", 0.5),
]


class Rule(NamedTuple):
    find: re.Pattern
    keywords: frozenset[bytes]
    label: str
    trust: float


class Notice(NamedTuple):
    label: str
    first_word: int
    n_words: int
    trust: float


@lru_cache(1)
def rules() -> list[Rule]:
    """All rules, the most telling wording first; versions before their bare names."""
    out = []
    for wording, keyword, trust in WORDINGS:
        for label, (names, versions, tag) in LICENSES.items():
            for version in versions if "V" in wording else [""]:
                if version or "V" not in wording or "T" in wording:
                    for name in [tag] if "T" in wording else names:
                        text = wording.replace("(?: V)?", f" {version}" if version else "").replace("T", name).replace("N", name).replace("V", version)
                        full = f"{label}-{version.replace(' ', '.')}" if version else label
                        keywords = frozenset(f"{keyword} {name}".encode().split())
                        out.append(Rule(re.compile(rf"(?<![^ ]){text}(?= |$)"), keywords, full, trust))
    out += [Rule(re.compile(rf"(?<![^ ]){text}(?= |$)"), frozenset([keyword.encode()]), label, trust) for text, keyword, label, trust in OTHER]
    return out


@lru_cache(1)
def _keywords() -> frozenset[frozenset[bytes]]:
    return frozenset(rule.keywords for rule in rules())


def _present(words: list[bytes]) -> set[bytes]:
    """The words of a text as keywords: either spelling of license, and names without a version joined to them."""
    present = set(words)
    present |= {w.rstrip(b"0123456789").removesuffix(b"v") for w in present if w[-1:].isdigit()}
    return present | {b"license"} if b"licence" in present else present


def notices(text: str) -> tuple[int, list[Notice], list[Notice]]:
    """Number of words, the set phrases and the rules' finds of a whole text, by place."""
    words = plain_words(text)
    plain = b" ".join(words).decode()
    blanks: list[int] = []

    def place(m: re.Match) -> int:
        """Number of the word where a match starts."""
        if not blanks:
            blanks.extend(b.start() for b in re.finditer(" ", plain))
        return bisect_left(blanks, m.start())

    base = [
        Notice(label, place(m), phrase.count(" ") + 1, 0.6)
        for phrase, label in PHRASES.items() if phrase in plain
        for m in re.finditer(rf"(?<![^ ]){phrase}(?= |$)", plain)
    ]
    found, spans, taken = [], [], Places([])
    present = _present(words)
    if wanted := {x for x in _keywords() if x <= present}:
        for rule in rules():
            if rule.keywords in wanted:
                # Finds of one rule never lie inside each other.
                if new := [m for m in rule.find.finditer(plain) if not taken.hold(*m.span())]:
                    spans += [m.span() for m in new]
                    taken = Places(spans)
                    found += [Notice(rule.label, place(m), m[0].count(" ") + 1, rule.trust) for m in new]
    return len(words), sorted(base, key=lambda n: n.first_word), sorted(found, key=lambda n: n.first_word)


def _summary(text: str) -> tuple:
    n, base, found = notices(text)
    labels = lambda them: ",".join(sorted({x.label for x in them}))
    return (
        n, len(base), base[0].first_word if base else None, base[-1].first_word if base else None,
        labels(base), labels(base + found), max((x.trust for x in base + found), default=0.0),
    )


def scan(docs: DataFrame) -> DataFrame:
    """Word count, set phrases, labels and the trust in the best find of every document.

    Null and empty texts have no words, empty labels and a score of 0.
    """
    fields = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return per_document(docs, _summary, fields)
