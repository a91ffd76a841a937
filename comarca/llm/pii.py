"""Personal data in text, found from anchors that local parsers expand.

An Aho-Corasick automaton runs once over each text and stops at anchors: at-signs,
URL schemes, plus signs, digits and words that announce an identifier. A small parser
for each kind then finds the borders around the anchor and validates the value. Every
parser reads forward from where it last stopped, so the time is linear in the text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comarca.llm.arrow import map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds in the order that breaks ties between spans with one start.
KINDS = (*BASE_KINDS, "url", "account", "secret")
ACCOUNT_CUES = ("iban", "account", "acct", "passport", "ssn", "social security")
ACCESS_KEY_CUE = "AKIA"
SECRET_CUES = ("password", "passwd", "token", "api_key", "api key", "secret")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"[ ().0-9-]*")
USER = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+@[A-Za-z0-9.-]+")
BEFORE_NUMBER = re.compile(r"(?: (?:number|no\.?|id))?[ :=#]{1,3}", re.IGNORECASE)
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
WORD_END = re.compile(r"(?<=[A-Za-z0-9])(?![A-Za-z0-9])")
NUMBER = re.compile(r"[A-Z0-9][A-Z0-9-]{5,33}(?![A-Za-z0-9])")
#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
ACCESS_KEY = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")
SECRET = re.compile(r"[\"']? ?[:=] ?[\"']?([A-Za-z0-9+/_.-]{8,})")


def luhn(digits: str) -> bool:
    """Check digit of payment cards: from the right, every second digit counts double."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def valid_iban(text: str) -> bool:
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def iban_end(text: str, start: int) -> int | None:
    """End of the IBAN that begins at ``start``: the last word end that gives a valid one.

    The characters that follow may look like more groups of it, so where the country is
    known its length decides.
    """
    run = IBAN.match(text, start)
    if run:
        length = IBAN_LENGTHS.get(run[0][:2])
        for end in reversed([m.end() for m in WORD_END.finditer(text, start, run.end() + 1) if m.end() <= run.end()]):
            size = end - start - text.count(" ", start, end)
            if size >= 15 and length in (None, size) and valid_iban(text[start:end]):
                return end
    return None


def lower(text: str) -> str:
    """The text in lower case, every character at its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """Finds the anchors in lower-cased text."""
    found = ahocorasick.Automaton()
    for kind, words in {"at": "@", "plus": "+", "digit": "0123456789", "scheme": ["://"], "account": ACCOUNT_CUES, "secret": SECRET_CUES}.items():
        for word in words:
            found.add_word(word, kind)
    found.add_word(ACCESS_KEY_CUE.lower(), "access key")
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) in code points, by start, then in the order of ``KINDS``.

    Spans of one kind don't overlap; those of different kinds may.
    """
    spans: list[tuple[str, int, int]] = []
    mail_from = dotted_to = card_to = phone_to = 0
    for at, kind in anchors().iter(lower(text)):
        if kind == "digit":
            if at >= dotted_to:
                run = DOTTED.match(text, at)
                dotted_to, start = run.end(), at
                parts = run[0].split(".") if run.end() - at > 6 else ()
                for i in range(0, len(parts) - 3, 4):
                    four = parts[i : i + 4]
                    end = start + sum(map(len, four)) + 3
                    if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                        spans.append(("ip", start, end))
                    start = end + 1
            if at >= card_to:
                run = CARD.match(text, at)
                card_to = run.end() if run else at + 1
                if card_to - at >= 12:
                    digits = run[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and luhn(digits):
                        spans.append(("card", at, card_to))
        elif kind == "at":
            head = text[mail_from:at]
            start = mail_from + len(head.rstrip(LOCAL))
            domain = DOMAIN.match(text, at + 1) if start < at else None
            if domain:
                spans.append(("email", start, domain.end()))
            mail_from = domain.end() if domain else at + 1
        elif kind == "plus":
            if at >= phone_to and text[at + 1 : at + 2] in tuple("0123456789"):
                rest = PHONE.match(text, at + 2)[0].rstrip(" ().-")
                if len(rest) >= 2:
                    phone_to = at + 2 + len(rest)
                    if 9 <= 1 + sum(c in "0123456789" for c in rest) <= 15:
                        spans.append(("phone", at, phone_to))
        elif kind == "scheme":
            user = USER.match(text, at + 1)
            if user:
                scheme = text[max(0, at - 12) : at - 2]
                start = at - 2 - (len(scheme) - len(scheme.rstrip("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+")))
                spans.append(("url", start, user.end()))
        elif kind == "account":
            before = BEFORE_NUMBER.match(text, at + 1)
            start = before.end() if before else at + 1
            end = iban_end(text, start)
            number = NUMBER.match(text, start) if before else None
            if end:
                spans.append(("account", start, end))
            elif number and sum(c in "0123456789" for c in number[0]) >= 5:
                spans.append(("account", *number.span()))
        elif kind == "access key":
            key = ACCESS_KEY.match(text, at + 1)
            if key and text.startswith(ACCESS_KEY_CUE, at + 1 - len(ACCESS_KEY_CUE)):
                spans.append(("secret", at + 1 - len(ACCESS_KEY_CUE), key.end()))
        else:
            value = SECRET.match(text, at + 1)
            if value and any(c in "0123456789" for c in value[1]):
                spans.append(("secret", *value.span(1)))
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span, or group of overlapping spans, replaced by its kind in brackets."""
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every whole text.

    Returns the id column, ``spans`` (array of kind, start and end in code points, end
    exclusive) and ``redacted``, the text with the spans replaced. A null text has no
    spans and stays null; an empty one stays empty. Repeated rows give repeated rows;
    other columns are not read.
    """

    def run(texts: pa.StringArray):
        spans, clean = [], []
        for text in texts.to_pylist():
            found = find_spans(text) if text else []
            spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
            clean.append(redact(text, found) if found else text)
        return None, [pa.array(spans, ARROW_SPANS), pa.array(clean, pa.string())]

    return map_texts(docs, id_col, text_col, run, [T.StructField("spans", T.ArrayType(SPAN)), T.StructField("redacted", T.StringType())])


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
