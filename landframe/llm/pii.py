"""Personal data found by fixed forms and by a semi-Markov conditional random field.

The fixed forms cover plain e-mail addresses, IP addresses, card numbers and international
telephone numbers. The random field adds what is written differently: it scores whole
candidate spans of up to ``LONGEST`` words, by features of the span as one piece, and picks
the boundaries and kinds that together score best. A word outside every span scores 0.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame

from landframe.llm.texts import Places, per_document

KINDS = ("email", "ip", "card", "phone")
LONGEST = 7
#: A span is added only if its chance among all ways to cut its surroundings is above this.
SURE = 0.9

AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    double = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in double)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fixed_forms(text: str) -> list[Span]:
    """Start, end and kind of everything in a fixed form, by kind and start."""
    spans, end = [], 0
    for m in AT.finditer(text) if "@" in text else ():
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            spans.append((start, end, "email"))
    spans += [(m.start(), m.end(), "ip") for m in IP.finditer(text) if all(len(n := p.lstrip("0")) < 4 and int(n or 0) <= 255 for p in m[0].split("."))]
    spans += [(m.start(), m.end(), "card") for m in CARD.finditer(text) if m.end() - m.start() > 15 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    spans += [(m.start(), m.end(), "phone") for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15] if "+" in text else []
    return spans


# The random field

CUES = {
    "email": re.compile(r"(?i)^(?:e-?mail|mail|contact|write)\W*$"),
    "ip": re.compile(r"(?i)^(?:ip|host|server|address)\W*$"),
    "card": re.compile(r"(?i)^(?:card|visa|mastercard|credit)\W*$"),
    "phone": re.compile(r"(?i)^(?:phone|tel|telephone|call|fax|mobile|cell)\W*$"),
}
SHAPES = {
    "parted_address": re.compile(r"(?i)[a-z0-9._%+-]+ ?(?:\(at\)|\[at\]| at ) ?[a-z0-9-]+(?: ?(?:\(dot\)|\[dot\]| dot |\.) ?[a-z0-9-]+)+"),
    "four_parts": re.compile(r"[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\.)[0-9]{1,3}){3}"),
    "card_groups": re.compile(r"[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
    "phone_groups": re.compile(r"(?:1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"),
    "trunk_groups": re.compile(r"(?:00[0-9]{2}|0[0-9]{2,4})[ /-][0-9]{3,4}(?:[ -]?[0-9]{2,4}){1,2}"),
    "only_digits": re.compile(r"[0-9]+"),
    "date": re.compile(r"[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{1,4}"),
}
EDGES = " \t\r\n,;:!?\"'<>"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
HINT = re.compile(r"[0-9]|(?i:[(\[]at[)\]]|[(\[]dot[)\]])")


def span_features(span: str, before: str) -> list[str]:
    """What holds for a candidate as a whole, and for the word before it."""
    n, found = len(_digits(span)), [name for name, shape in SHAPES.items() if shape.fullmatch(span)]
    found.append("digits_" + ("0" if n == 0 else "few" if n < 7 else "phone" if n < 13 else "13_15" if n < 16 else "card" if n < 20 else "many"))
    if n >= 16 and luhn(_digits(span)):
        found.append("check_digit")
    found += ["cue_" + kind for kind, cue in CUES.items() if cue.match(before)]
    return found + (["no_shape"] if len(found) == 1 else [])


def _islands(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words with digits or spelled-out signs, each with the word before it.

    Words elsewhere can't be part of a span, so the field needn't look at them.
    """
    spelled = " dot " in text
    if not spelled and not HINT.search(text):
        return
    words = [m.span() for m in WORD.finditer(text)]
    own = [bool(HINT.search(text, a, b)) for a, b in words]
    for i in [i for i, hit in enumerate(own) if hit]:
        for near in (i - 1, i + 1):
            if 0 <= near < len(words) and any(sign in text[slice(*words[i])] for sign in "(["):
                own[near] = True
    for i in range(1, len(words) - 3 if spelled else 0):
        if text[slice(*words[i])].lower() == "at" and text[slice(*words[i + 2])].lower() == "dot":
            own[i - 1 : i + 4] = [True] * 5
    start = None
    for i, hit in enumerate([*own, False]):
        if hit and start is None:
            start = i
        elif not hit and start is not None:
            yield [words[start - 1] if start else (0, 0), *words[start:i]]
            start = None


def _candidates(text: str, words: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int, list[str]]]:
    """First and last word, start, end and features of each span of an island."""
    for last in range(1, len(words)):
        for first in range(max(1, last - LONGEST + 1), last + 1):
            a, b = words[first][0], words[last][1]
            while a < b and text[a] in EDGES:
                a += 1
            while b > a and (text[b - 1] in EDGES or text[b - 1] == "."):
                b -= 1
            if a < b and b - a < 100:
                yield first, last, a, b, span_features(text[a:b], text[slice(*words[first - 1])])


Weights = dict[tuple[str, str], float]


def _score(weights: Weights, kind: str, features: list[str]) -> float:
    return sum(weights.get((kind, f), 0.0) for f in features) + weights.get((kind, "any"), 0.0)


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def _chances(n: int, scored: list[tuple[int, int, float]]) -> list[float]:
    """Chance of each (first, last, score) among all ways to cut words 1 to n, by a forward and a backward pass."""
    ending: dict[int, list] = {}
    starting: dict[int, list] = {}
    for x in scored:
        ending.setdefault(x[1], []).append(x)
        starting.setdefault(x[0], []).append(x)
    front, back = [0.0] * (n + 2), [0.0] * (n + 2)
    for i in range(1, n + 1):
        front[i] = front[i - 1]
        for first, _, score in ending.get(i, ()):
            front[i] = _log_sum(front[i], front[first - 1] + score)
    for i in range(n, 0, -1):
        back[i] = back[i + 1]
        for _, last, score in starting.get(i, ()):
            back[i] = _log_sum(back[i], score + back[last + 1])
    return [math.exp(front[first - 1] + score + back[last + 1] - front[n]) for first, last, score in scored]


def examples(n: int, seed: int = 7) -> Iterator[tuple[str, list[Span]]]:
    """Lines with marked personal data in many ways of writing, and with harmless numbers.

    All of it is made up from patterns; ``9`` stands for a digit and ``a`` for a letter.
    """
    draw = random.Random(seed)
    forms = {
        "email": ["aaaa (at) aaaaa.com", "aaa.aaaa [at] aaaa [dot] org", "aaaa9 at aaaaa dot net", "aaaaa(at)aaaa.de", "aaaa[at]aaaaaa[dot]com"],
        "ip": ["99[.]99[.]99[.]99", "99(.)99(.)99(.)99"],
        "card": ["9999 9999 9999 9999", "9999-9999-9999-9999", "9999.9999.9999.9999"],
        "phone": ["999-999-9999", "(999) 999-9999", "999.999.9999", "1-999-999-9999", "0999 9999999", "0099 999 999 9999", "099/999 9999", "999 999 9999"],
    }
    harmless = ["9", "99", "999", "9999", "99999", "9,999", "9.99", "99.99.9999", "9999-99-99", "99/99/9999", "999999", "9999999999", "9999999999999999", "999999999999", "v9.9.9", "99:99", "99%", "9999-9999", "9.9.9", "99 99 99", "999-9999999-99", "aaaa (aaa) aaaa", "aaa at aaa 9", "aaaa (9999)"]
    cues = {"email": ["mail:", "contact"], "ip": ["ip", "host"], "card": ["card", "visa:"], "phone": ["tel", "phone:", "call"]}

    def fill(form: str) -> str:
        return "".join(draw.choice("123456789") if c == "9" else draw.choice("abcdefghiklmnoprstuw") if c == "a" and "at" not in form[max(0, i - 1): i + 2].replace("aat", "") else c for i, c in enumerate(form))

    for _ in range(n):
        text, spans = "", []
        for _ in range(draw.randint(1, 3)):
            text += " ".join("".join(draw.choice("aeilnorst") for _ in range(draw.randint(2, 8))) for _ in range(draw.randint(1, 4))) + " "
            if draw.random() < 0.55:
                text += fill(draw.choice(harmless)) + " "
            else:
                kind = draw.choice(KINDS)
                text += (draw.choice(cues[kind]) + " ") * (draw.random() < 0.3)
                span = fill(draw.choice(forms[kind]))
                spans.append((len(text), len(text) + len(span), kind))
                text += span + draw.choice([" ", ", ", ". "])
        yield text, spans


@lru_cache(1)
def trained(n: int = 500, passes: int = 12, rate: float = 0.5, decay: float = 1e-3) -> Weights:
    """Weights that make the marked spans of the examples likely, by gradient steps on their likelihood."""
    lattices = []
    for text, spans in examples(n):
        for words in _islands(text):
            found = [(first, last, kind, ["any", *features], (a, b, kind) in spans) for first, last, a, b, features in _candidates(text, words) for kind in KINDS]
            lattices.append((len(words) - 1, found))
    weights: Weights = {}
    for _ in range(passes):
        for size, found in lattices:
            scored = [(first, last, sum(weights.get((kind, f), 0.0) for f in features)) for first, last, kind, features, _ in found]
            for (_, _, kind, features, right), chance in zip(found, _chances(size, scored)):
                if abs(step := right - chance) > 1e-3:
                    for f in features:
                        old = weights.get((kind, f), 0.0)
                        weights[kind, f] = old + rate * (step - decay * old)
    return weights


def likely_spans(text: str, weights: Weights) -> list[Span]:
    """The best way to cut each island of the text, as far as its spans are sure."""
    out = []
    for words in _islands(text):
        n, found = len(words) - 1, []
        for first, last, a, b, features in _candidates(text, words):
            if "no_shape" not in features:
                found += [(first, last, score, (a, b, kind)) for kind in KINDS if (score := _score(weights, kind, features)) > 0]
        if not found:
            continue
        best: list[tuple[float, int, int | None]] = [(0.0, 0, None)]
        ending: dict[int, list[int]] = {}
        for i, x in enumerate(found):
            ending.setdefault(x[1], []).append(i)
        for last in range(1, n + 1):
            here = (best[last - 1][0], last - 1, None)
            for i in ending.get(last, ()):
                here = max(here, (best[found[i][0] - 1][0] + found[i][2], found[i][0] - 1, i), key=lambda x: x[0])
            best.append(here)
        chances, at = _chances(n, [x[:3] for x in found]), n
        while at:
            _, at, i = best[at]
            if i is not None and chances[i] > SURE:
                out.append(found[i][3])
    return out


def personal_data(text: str, weights: Weights) -> tuple[list[Span], list[Span]]:
    """Fixed forms, and all spans with those that the field adds where none stands yet; by kind and start."""
    order = lambda s: (KINDS.index(s[2]), s[0])
    base = fixed_forms(text)
    known = Places(s[:2] for s in base)
    added = [s for s in likely_spans(text, weights) if not known.touch(s[0], s[1])]
    return base, sorted(base + added, key=order)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _summary(text: str, weights: Weights) -> tuple:
    base, spans = personal_data(text, weights)
    counts = [sum(s[2] == kind for s in base) for kind in KINDS]
    return *counts, hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans)


def scan(docs: DataFrame) -> DataFrame:
    """Counts and digest of the fixed forms, and all spans, of every document.

    ``spans`` lists ``kind:start:end`` in code points; null and empty texts have none.
    """
    weights = trained()
    fields = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return per_document(docs, lambda text: _summary(text, weights), fields)
