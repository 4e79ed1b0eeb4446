"""Personal data in documents: plain patterns, joined by a semi-Markov random field.

The patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers.  The random field scores whole spans, not single words: how many
digits a span has, whether its check digit is right, what stands around it.
A dynamic program over spans of bounded length picks the best boundaries and
types of a stretch of text at once.  It finds what the patterns miss, such as
phone numbers without a country code or card numbers with dots.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsmith.llm.common import free_name

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]*+")
DIGIT = re.compile(r"[^0-9]+")

SPAN_TOKENS = 15
TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|\s+|.", re.S)
HINT = re.compile(r"[0-9@]+")
REACH = 48
CUES = {"phone": {"tel", "phone", "call", "mobile", "fax", "telefon"}, "card": {"card", "visa", "mastercard", "karte", "carte", "tarjeta"},
        "ip": {"ip", "host", "server", "address"}, "email": {"mail", "email", "contact", "write"}}
Span = tuple[int, int, str]


def order(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def luhn(digits: str) -> bool:
    pairs = [int(d) for d in reversed(digits)]
    return (sum(pairs[::2]) + sum(d * 2 - 9 * (d > 4) for d in pairs[1::2])) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) of the plain patterns, by start, then kind; those of one kind don't overlap."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free, "email"))
        at = text.find("@", free)
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(bare := part.lstrip("0")) <= 3 and int(bare or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if 14 <= len(m[0]) <= 37 and 14 <= len(digits := DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        number = m[0].rstrip(" ().-")
        if len(number) >= 4 and 10 <= len(DIGIT.sub("", number)) <= 15:
            found.append((m.start(), m.start() + len(number), "phone"))
    return sorted(found, key=order)


def features(text: str, start: int, end: int) -> list[str] | None:
    """What tells about a whole span; None if it can be no personal data."""
    span = text[start:end]
    digits, at = DIGIT.sub("", span), span.count("@")
    if not at and len(digits) < 4 or len(span) > 80 or span[0] in " .-" or not span[-1].isalnum():
        return None
    letters, signs = any(c.isalpha() for c in span), set(re.sub(r"[A-Za-z0-9]", "", span))
    before, after = text[start - 1:start], text[end:end + 1]
    out = ["any", f"digits{min(len(digits), 20)}" if not at else "with@", f"letters{letters}", f"plus{span[0] == '+'}", f"odd{bool(signs - set(' .()+-@_%'))}"]
    out += [f"joined{(before.isalnum() or before in set('@+-._(=') - {''}) + (after.isalnum() or after in set('@_=') - {''} or text[end:end + 2][1:].isalnum() and after in set('.-@') - {''})}"]
    if at:
        name, _, domain = span.partition("@")
        out.append(f"address{at == 1 and ' ' not in span and bool(name) and re.fullmatch(r'[A-Za-z0-9-]+([.][A-Za-z0-9-]+)*[.][A-Za-z]{2,}', domain) is not None}")
    else:
        groups = re.findall("[0-9]+", span)
        out += [f"groups{min(len(groups), 6)}", f"check{13 <= len(digits) <= 19 and luhn(digits)}", f"dots{min(span.count('.'), 4)}",
                f"quads{len(groups) == 4 and signs == {'.'} and all(int(g) <= 255 for g in groups)}", f"last{min(len(groups[-1]), 5)}", f"even{len({len(g) for g in groups}) == 1}"]
    cue = re.findall(r"[A-Za-z]+", text[max(0, start - 20):start].lower())[-1:]
    return out + [f"after {kind}" for kind in KINDS if cue and cue[0] in CUES[kind]]


def candidates(text: str) -> Iterator[list[tuple[int, int, int, int, list[str]]]]:
    """Per token of a stretch, the possible spans from there on: first token, last token + 1, start, end, features."""
    tokens, coming = (m.span() for m in TOKEN.finditer(text)), deque()
    for i in count():
        coming.extend(islice(tokens, SPAN_TOKENS - len(coming)))
        if not coming:
            return
        start, spans = coming[0][0], []
        if text[start].isalnum() or text[start] in "+(":
            for j, (last, end) in enumerate(coming, i + 1):
                if end - start > 80 or "\n" in text[last:end]:
                    break
                if text[end - 1].isalnum() and (found := features(text, start, end)):
                    spans.append((i, j, start, end, found))
        coming.popleft()
        yield spans


Weights = dict[str, dict[str, float]]


def best_spans(text: str, weights: Weights) -> list[Span]:
    """The best set of spans of a stretch; text outside them scores 0.

    Only the best ways to reach the next few tokens are kept, each as its
    score and its chain of spans.
    """
    here, coming = (0.0, None), deque([None] * SPAN_TOKENS)
    for spans in candidates(text):
        for i, j, start, end, found in spans:
            score, kind = max((sum(weights[kind].get(f, 0.0) for f in found), kind) for kind in KINDS)
            known = coming[j - i - 1]
            if score > 0 and (known is None or here[0] + score > known[0]):
                coming[j - i - 1] = here[0] + score, ((start, end, kind), here[1])
        reached = coming.popleft()
        coming.append(None)
        if reached and reached[0] > here[0]:
            here = reached
    out, left = [], here[1]
    while left:
        span, left = left
        out.append(span)
    return out[::-1]


def examples(number: int, seed: int = 1) -> Iterator[tuple[str, list[Span]]]:
    """Made-up stretches of text with their spans: personal data in many spellings, and numbers that are none."""
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("abcdefghilmnoprstuvw", k=rng.randint(2, 9)))

    def card() -> str:
        bare = rng.choice("3456") + digits(rng.choice([13, 14, 14, 14, 14]))
        bare += next(d for d in "0123456789" if luhn(bare + d))
        gap = rng.choice(["", "", " ", "-", "."])
        return gap.join(bare[i:i + 4] for i in range(0, len(bare), 4))

    def phone() -> str:
        area, a, b = digits(3), digits(3), digits(4)
        return rng.choice([f"+{rng.randint(1, 99)} ({area}) {a}-{b}", f"({area}) {a}-{b}", f"{area}-{a}-{b}", f"+{rng.randint(1, 99)}{area}{a}{b}", f"+{rng.randint(1, 99)} {area} {a} {b}"])

    made = {"card": card, "phone": phone, "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
            "email": lambda: f"{word()}{rng.choice(['', '.', '_', '-'])}{rng.choice([word(), digits(2)])}@{word()}{rng.choice(['', digits(1)])}.{rng.choice(['', word() + '.'])}{rng.choice(['com', 'org', 'net', 'de'])}"}
    other = [lambda: f"{rng.randint(0, 30)}.{rng.randint(0, 30)}.{rng.randint(0, 30)}", lambda: f"20{digits(2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}", lambda: digits(rng.randint(1, 12)), lambda: digits(rng.randint(14, 19)),
             lambda: f'= "{"".join(rng.choices("0123456789abcdef", k=40))}"', lambda: f"{digits(2)}:{digits(2)}:{digits(2)}", lambda: f"@{word()}", lambda: f"{digits(3)},{digits(3)}.{digits(2)}",
             lambda: f"{digits(3)}-{digits(2)}-{digits(4)}", lambda: f"{digits(4)} {digits(4)}", lambda: f"{word()}{digits(4)}", lambda: f"{digits(5)}.{digits(6)}", lambda: f"978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}"]
    for _ in range(number):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            kind = rng.choice(KINDS + ["none"] * 4)
            text += f"{word()} "
            if kind != "none" and rng.random() < 0.2:
                text += f"{rng.choice(sorted(CUES[kind]))}{rng.choice([' ', ': '])}"
            part = made[kind]() if kind != "none" else rng.choice(other)()
            if kind != "none":
                spans.append((len(text), len(text) + len(part), kind))
            text += part + rng.choice([" ", ", ", ". ", "### "])
        yield text + word(), spans


@lru_cache(1)
def trained(number: int = 1000, rounds: int = 8, rate: float = 0.5, decay: float = 1e-4) -> Weights:
    """Weights of the random field, by gradient steps on the likelihood of ``number`` made-up stretches."""
    weights: Weights = {kind: {} for kind in KINDS}
    squares: Weights = {kind: {} for kind in KINDS}
    data = [(len(of_token := [*candidates(text)]), [*chain.from_iterable(of_token)], set(gold)) for text, gold in examples(number)]

    def log_sum(a: float, b: float) -> float:
        return max(a, b) + math.log1p(math.exp(-abs(a - b)))

    for _ in range(rounds):
        for n, spans, gold in data:
            scored = [(i, j, sum(weights[kind].get(f, 0.0) for f in found), kind, found, (start, end, kind) in gold) for i, j, start, end, found in spans for kind in KINDS]
            ahead, behind, by_end, by_start = [0.0] * (n + 1), [0.0] * (n + 1), {}, {}
            for one in scored:
                by_end.setdefault(one[1], []).append(one)
                by_start.setdefault(one[0], []).append(one)
            for j in range(1, n + 1):
                ahead[j] = ahead[j - 1]
                for i, _, score, *_ in by_end.get(j, ()):
                    ahead[j] = log_sum(ahead[j], ahead[i] + score)
            for i in range(n - 1, -1, -1):
                behind[i] = behind[i + 1]
                for _, j, score, *_ in by_start.get(i, ()):
                    behind[i] = log_sum(behind[i], behind[j] + score)
            for i, j, score, kind, found, true in scored:
                slope = true - math.exp(min(0.0, ahead[i] + score + behind[j] - ahead[n]))
                if abs(slope) > 1e-3:
                    own, seen = weights[kind], squares[kind]
                    for f in found:
                        seen[f] = seen.get(f, 1e-2) + slope * slope
                        own[f] = own.get(f, 0.0) * (1 - decay) + rate * slope / math.sqrt(seen[f])
    return weights


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a text that may hold personal data: digits and at signs with what stands around them."""
    start = end = None
    for m in HINT.finditer(text):
        if end is not None and m.start() - end > 2 * REACH:
            yield max(0, start - REACH), end + REACH
            start = None
        start, end = m.start() if start is None else start, m.end()
    if start is not None:
        yield max(0, start - REACH), end + REACH


def all_spans(text: str, weights: Weights) -> tuple[list[Span], list[Span]]:
    """Spans of the plain patterns, and these with those that the random field adds beside them."""
    base = plain_spans(text)
    taken, covered = [*base], bytearray(len(text))
    for start, end, _ in base:
        covered[start:end] = b"\1" * (end - start)
    for start, stop in stretches(text):
        for a, b, kind in best_spans(text[start:stop], weights):
            if 1 not in covered[start + a:start + b]:
                taken.append((start + a, start + b, kind))
    return base, sorted(set(taken), key=order)


def spelled(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns ``doc_id``, the number of plain matches of each kind, their
    digest ``base_sha256``, and ``spans``: every span as kind:start:end in
    code points, end exclusive, by start, joined with commas.  Null counts as
    empty; an empty text has no spans.
    """
    weights = trained()

    @F.arrow_udf("struct<" + ",".join(f"n_{kind}:bigint" for kind in KINDS) + ",base_sha256:string,spans:string>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            base, every = all_spans(text.as_py() or "", weights)
            counts = {f"n_{kind}": sum(s[2] == kind for s in base) for kind in KINDS}
            rows.append(counts | {"base_sha256": hashlib.sha256(spelled(base).encode()).hexdigest(), "spans": spelled(every)})
        return pa.array(rows, pa.struct([(f"n_{kind}", pa.int64()) for kind in KINDS] + [("base_sha256", pa.string()), ("spans", pa.string())]))

    return docs.select("doc_id", found(F.col("text")).alias("found")).select("doc_id", "found.*")


def masked(text: Column) -> Column:
    """A text column with each span replaced by its kind in brackets, such as [EMAIL]; null stays null."""
    weights = trained()

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            text, at, parts = text.as_py(), 0, []
            for start, end, kind in all_spans(text or "", weights)[1]:
                if end > at:
                    parts += [text[at:start] if start > at else "", f"[{kind.upper()}]" if start >= at else ""]
                    at = end
            out.append(text if text is None else "".join(parts) + text[at:])
        return pa.array(out, pa.string())

    return mask(text)


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars``, if there, brought up to date."""
    name = free_name(docs, "masked")
    out = docs.withColumn(name, masked(F.col("text")))
    kept = [F.col(name).alias(c) if c == "text" else F.char_length(name).cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]
    return out.select(*kept)
