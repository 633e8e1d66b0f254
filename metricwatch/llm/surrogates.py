"""Personal data replaced by surrogates of the same kind and form.

Each detected value gets a made-up one: drawn from a keyed hash, so the same
value has the same surrogate in every document and nobody without the key can
go back. Names keep their gender and script, numbers their grouping, e-mail
addresses their shape. A name that follows a title once is replaced wherever it
stands in that document. Surrogates that two values would share, or that are
real values elsewhere, are drawn again until all differ.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.storage import stored

# Titles before a name, with the gender they tell; n for none.
TITLES = {
    "Mr": "m", "Mister": "m", "Sir": "m", "Herr": "m", "Monsieur": "m", "M": "m", "Señor": "m", "Sr": "m", "Don": "m",
    "господин": "m", "Господин": "m",
    "Mrs": "f", "Ms": "f", "Miss": "f", "Madam": "f", "Frau": "f", "Madame": "f", "Mme": "f", "Mlle": "f",
    "Señora": "f", "Sra": "f", "Srta": "f", "Doña": "f", "госпожа": "f", "Госпожа": "f",
    "MR": "m", "MRS": "f", "Dra": "f", "Doctora": "f", "Profesora": "f",
    "Dr": "n", "DR": "n", "Doctor": "n", "Doktor": "n", "Docteur": "n", "Prof": "n", "PROF": "n", "Professor": "n",
    "Professeur": "n", "Profesor": "n", "Mx": "n", "Rev": "n", "Reverend": "n",
    "доктор": "n", "Доктор": "n", "профессор": "n", "Профессор": "n",
}

# Titles that are also names or initials, so they may follow another title as such.
ALSO_NAMES = {"Don", "M"}

# Capitalised words that end a name: what often begins the next clause, and what follows a surname.
NO_NAMES = set(
    "a an and are as at but by for from had has have he her his i if in is it my no not of on or our she so that the"
    " their then they this to was we were what when where who will with you your jr sr junior senior ii iii iv phd md"
    " et est il elle le la les un une und ist er sie der die das ein eine y es él ella el los и в на не он она они это"
    .split()
)

# Given names by script and gender, and syllables that surnames are made of.
GIVEN_NAMES = {
    "Latin m": ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Karl", "Leo", "Marco"],
    "Latin f": ["Alma", "Bianca", "Clara", "Diana", "Elena", "Frida", "Hanna", "Irene", "Julia", "Laura", "Maria", "Nora"],
    "Latin n": ["Alex", "Charlie", "Dominique", "Eden", "Kim", "Nicola", "Noel", "Robin", "Sam", "Sascha", "Toni", "Yuri"],
    "Cyrillic m": ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Игорь", "Кирилл", "Максим", "Олег"],
    "Cyrillic f": ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Ксения", "Мария", "Нина", "Ольга", "Софья"],
}
SYLLABLES = {
    "Latin": ["bar", "den", "fal", "gor", "hel", "kam", "lin", "mar", "nor", "pel", "ros", "sel", "tar", "ven", "wil", "zan"],
    "Cyrillic": ["бар", "вел", "гор", "дан", "зор", "кам", "лин", "мар", "нов", "пол", "рос", "сел", "тар", "хол"],
}
SURNAME_ENDS = {"Latin m": "", "Cyrillic m": "ов", "Cyrillic f": "ова"}

_TITLE = "|".join(sorted(TITLES, key=len, reverse=True))
_NEXT_TITLE = "|".join(sorted(TITLES.keys() - ALSO_NAMES, key=len, reverse=True))
_UPPER = "".join(c for c in map(chr, range(0x2000)) if c.isupper())
_LETTER = r"(?:[^\W\d_]|[\u0300-\u036f])"
# A capital and the letters after it, past an apostrophe too unless a verb or possessive is joined there.
_NAME = rf"[{_UPPER}]{_LETTER}*+(?:['’](?!(?i:s|d|m|ll|re|ve)\b){_LETTER}++)*+"
_PARTICLES = (
    r"(?:(?:van|von|vom|der|den|de|del|della|di|da|do|dos|das|du|la|las|le|los|ter|ten|zu|zur|bin|ibn|al|el|y)[ \u00a0]"
    r"|[dl]['’]|(?:al|el)-)*+"
)
_ENTITY = re.compile(
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})"
    r"|(?P<secret>(?<![0-9A-Za-z])(?=[a-zA-Z]*[0-9])(?:[0-9a-fA-F]{32,}|[A-Za-z]{2,6}[_-][0-9A-Za-z]{16,})(?![0-9A-Za-z]))"
    r"|(?P<address>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d))"
    r"|(?P<card>(?<![\d.,])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\d]))"
    r"|(?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))"
    r"|(?P<phone>(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d))"
    rf"|\b(?P<title>(?:{_TITLE})\b(?:\.?\s ?(?:{_NEXT_TITLE})\b)*)(?:\.?\s ?|\.)(?={_PARTICLES}[{_UPPER}])"
)
_NEXT_NAME = re.compile(rf"{_PARTICLES}({_NAME})")
_AFTER_NAME, _AFTER_INITIAL = re.compile(r"[ \u00a0-]"), re.compile(r"\.?[ \u00a0]?-?")
_MENTION = re.compile(rf"(?<!\w)((?:[{_UPPER}]\.[ \u00a0]?)*)({_NAME})")

# Cheap test that every text with an entity passes; the rest is never parsed.
MAY_HOLD = rf"@|[0-9]{{2}}|\b({_TITLE})\b"

_FOUND = "doc_id long, kind string, value string"


def _script(word: str) -> str:
    return "Cyrillic" if "Ѐ" <= word[0] < "԰" else "Latin"


def _plain(name: str) -> str:
    """A name without regard to capitals, kind of apostrophe and composition of accents."""
    return unicodedata.normalize("NFC", name).lower().replace("’", "'")


def _names_after(title: str, text: str, at: int) -> list[tuple[int, int, str, str]]:
    """The names and initials from ``at`` on, as :func:`find_entities` gives them.

    The last name is the surname, those before it are given names. Parts
    joined by a hyphen are names of their own; particles stay as they are.
    """
    words: list[tuple[int, int, bool]] = []
    joined = False
    while match := _NEXT_NAME.match(text, at):
        if len(match[1]) > 1 and (_plain(match[1]) in NO_NAMES or match[1] in TITLES.keys() - ALSO_NAMES):
            break
        start, end = match.span(1)
        words.append((start, end, joined))
        after = (_AFTER_INITIAL if end - start == 1 else _AFTER_NAME).match(text, end)
        if not after:
            break
        joined, at = after[0].endswith("-"), after.end()
    # A single letter at the end is an initial only with its full stop.
    while words and words[-1][1] - words[-1][0] == 1 and text[words[-1][1] : words[-1][1] + 1] != ".":
        words.pop()
    full = [i for i, (start, end, _) in enumerate(words) if end - start > 1]
    if not full:
        return []
    first = last = full[-1]
    while words[first][2]:
        first -= 1
    gender = next((TITLES[t] for t in re.findall(r"\w+", title) if TITLES[t] != "n"), "n")
    found = []
    for i, (start, end, _) in enumerate(words):
        value = _plain(text[start:end])
        script = _script(value)
        if end - start == 1:
            kind = f"initial {script}"
        elif script == "Cyrillic":
            # The surname's ending tells the gender where the title does not.
            told = gender if gender != "n" else "f" if text[words[last][1] - 1].lower() in "ая" else "m"
            kind = f"{'surname' if first <= i <= last else 'given'} {script} {told}"
        else:
            # Latin surnames are the same for men and women.
            kind = "surname Latin m" if first <= i <= last else f"given Latin {gender}"
        found.append((start, end, kind, value))
    return found


def find_entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, kind and canonical value of each detected entity, in the order of the text.

    Spellings of one value share a canonical form: numbers without their
    grouping, all else in lower case. Names are found after a title, and then
    wherever the same name stands in the text; initials with the name that
    they belong to. A name has one kind in all of the text.
    """
    found: list[tuple[int, int, str, str]] = []
    names: dict[str, str] = {}
    at = 0
    while match := _ENTITY.search(text, at):
        at = match.end()
        if match["title"]:
            for start, at, kind, value in _names_after(match["title"], text, at):
                found.append((start, at, kind, value))
                if not kind.startswith("initial") and names.get(value, " n").endswith(" n"):
                    names[value] = kind
        elif match.lastgroup in ("card", "phone", "ssn"):
            found.append((match.start(), at, match.lastgroup, re.sub(r"\D", "", match[0])))
        else:
            found.append((match.start(), at, match.lastgroup, match[0].lower()))
    at = 0
    for start, end, kind, value in [*found, (len(text), len(text), "", "")]:
        for match in _MENTION.finditer(text, at, start) if names else ():
            if (name := _plain(match[2])) in names:
                for i in range(*match.span(1)):
                    if text[i].isupper():
                        yield i, i + 1, f"initial {_script(text[i])}", text[i].lower()
                yield *match.span(2), names[name], name
        if kind:
            yield start, end, names[value] if kind.startswith(("given", "surname")) else kind, value
        at = end


def _numbers(key: bytes, *parts: object) -> Iterator[int]:
    """An endless stream of bytes that depends on the key and the parts."""
    block = 0
    while True:
        yield from blake2b(repr((*parts, block)).encode(), key=key, digest_size=64).digest()
        block += 1


def _luhn(digits: str) -> int:
    """Check sum of a card number; 0 for valid ones."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def _same_shape(value: str, drawn: Iterator[int]) -> str:
    """Digits for digits, ASCII letters for letters; all else stays."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return "".join(
        str(next(drawn) % 10) if c.isdigit() else letters[next(drawn) % 26] if c.isalpha() else c for c in value
    )


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """A made-up canonical value of the same kind; another one for each attempt."""
    drawn = _numbers(key, kind, value, attempt)
    if kind == "email":
        # Short addresses have few surrogates of their length, so more letters come after each few collisions.
        name, _, host = value.partition("@")
        return f"{_same_shape(name + 'a' * (attempt // 4), drawn)}@{_same_shape(host.split('.')[0], drawn)}.example"
    if kind == "address":
        return ".".join(str(1 + next(drawn) % 254) for _ in range(4))
    if kind == "secret":
        if re.fullmatch("[0-9a-f]+", value):
            return "".join(f"{next(drawn) % 16:x}" for _ in value)
        head = re.match("[a-z]{2,6}[_-]", value)[0]
        return head + _same_shape(value[len(head) :], drawn)
    if kind in ("card", "phone", "ssn"):
        # A phone number keeps its first digit, the beginning of its country or area code, while there are free ones.
        kept = int(kind == "phone" and attempt < 8)
        digits = value[:kept] + "".join(str(next(drawn) % 10) for _ in value[kept:])
        if kind == "card" and _luhn(value) == 0:
            digits = next(d for d in (digits[:-1] + str(last) for last in range(10)) if _luhn(d) == 0)
        return digits
    part, script, gender = kind.split()
    names = GIVEN_NAMES[f"{script} {gender}"]
    if part == "given" and attempt < 4:
        return names[next(drawn) % len(names)].lower()
    # More syllables after each few collisions, so that free names never run out.
    made = "".join(SYLLABLES[script][next(drawn) % len(SYLLABLES[script])] for _ in range(3 + attempt // 4))
    return made + (SURNAME_ENDS[f"{script} {gender}"] if part == "surname" else "")


def _in_form_of(original: str, kind: str, made: str) -> str:
    """Write a canonical surrogate with the grouping or capitals of the text it replaces."""
    if kind in ("card", "phone", "ssn"):
        digits = iter(made)
        return "".join(next(digits) if c.isdigit() else c for c in original)
    if original.isupper():
        return made.upper()
    return made.capitalize() if kind.startswith(("given", "surname")) else made


def _initial(key: bytes, kind: str, letter: str, known: dict[tuple[str, str], str]) -> str:
    """Another initial: that of the surrogate for a given name of the document, or else a drawn one."""
    for (other, value), made in sorted(known.items()):
        if other.startswith("given") and value[0] == letter:
            return made[0].upper()
    names = GIVEN_NAMES[f"{kind.split()[1]} m"]
    return next(names[n % len(names)][0] for n in _numbers(key, kind, letter) if names[n % len(names)][0].lower() != letter)


def _find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (doc, kind, value)
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for kind, value in sorted({(kind, value) for _, _, kind, value in find_entities(text)})
            if not kind.startswith("initial")
        ]
        yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "kind", "value"), row)) for row in rows], pa.schema(
            [("doc_id", pa.int64()), ("kind", pa.string()), ("value", pa.string())]
        ))


def draw_surrogates(values: DataFrame, key: bytes) -> DataFrame:
    """One ``made`` value for each distinct ``kind`` and ``value``, different from all others.

    Each round draws again for values whose surrogate is taken: by a value
    that comes first in order, or by a real value of the same kind. The real
    values and the surrogates settled so far are compared by joins, never
    gathered in one place.
    """

    @F.pandas_udf("string")
    def draw(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *row) for row in zip(kind, value, attempt)], dtype=object)

    values = stored(values.select("kind", "value").distinct(), "values")
    real = values.select("kind", F.col("value").alias("made"), F.lit(True).alias("real"))
    drawn = values.withColumn("attempt", F.lit(0))
    settled = None
    while True:
        drawn = stored(drawn.withColumn("made", draw("kind", "value", "attempt")), "drawn")
        first = drawn.groupBy("kind", "made").agg(F.min("value").alias("first"))
        taken = real if settled is None else real.union(settled.select("kind", "made", F.lit(True)))
        judged = drawn.join(first, ["kind", "made"]).join(taken.distinct(), ["kind", "made"], "left")
        judged = stored(judged.withColumn("free", (F.col("value") == F.col("first")) & F.col("real").isNull()), "drawn")
        free = judged.where("free").select("kind", "value", "made")
        settled = free if settled is None else settled.union(free)
        drawn = judged.where("not free").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        if drawn.isEmpty():
            return settled


def _surrogates_by_kind(found: DataFrame, key: bytes) -> DataFrame:
    """``made`` for each ``kind`` and ``value``; a given name without a gender has that of its namesakes."""
    values = stored(found.select("kind", "value").distinct(), "kinds")
    told = values.where("kind in ('given Latin m', 'given Latin f')").groupBy("value").agg(F.min("kind").alias("told"))
    neutral = F.col("kind") == "given Latin n"
    values = values.join(told, "value", "left").withColumn("told", F.when(neutral, F.coalesce("told", "kind")).otherwise(F.col("kind")))
    drawn = draw_surrogates(values.select(F.col("told").alias("kind"), "value"), key).withColumnRenamed("kind", "told")
    return values.join(drawn, ["told", "value"]).select("kind", "value", "made")


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the personal data in ``text`` by surrogates drawn with ``key``.

    Detected are e-mail and IP addresses, phone, card and social security
    numbers, access tokens, and names that follow a title somewhere in the
    document. All columns of ``docs`` come back, and ``n_replaced`` tells how
    many distinct values were replaced in the document; initials count with
    their name. Texts without any, null and empty ones included, are not
    changed. ``doc_id`` is unique.
    """

    @F.pandas_udf("string")
    def rewrite(texts: pd.Series, made: pd.Series) -> pd.Series:
        changed = []
        for text, rows in zip(texts, made):
            known = {(row["kind"], row["value"]): row["made"] for row in rows}
            pieces, at = [], 0
            for start, end, kind, value in find_entities(text):
                new = _initial(key, kind, value, known) if kind.startswith("initial") else _in_form_of(text[start:end], kind, known[kind, value])
                pieces += text[at:start], new
                at = end
            changed.append("".join(pieces) + text[at:])
        return pd.Series(changed, dtype=object)

    likely = F.coalesce(F.col("text").rlike(MAY_HOLD), F.lit(False))
    texts = docs.where(likely).select(F.col("doc_id").cast("long"), "text")
    found = stored(texts.mapInArrow(_find_batches, _FOUND), "entities")
    made = found.join(_surrogates_by_kind(found, key), ["kind", "value"])
    made = made.groupBy(F.col("doc_id").alias("_found_id")).agg(F.collect_list(F.struct("kind", "value", "made")).alias("_made"))
    made = stored(made, "surrogates")
    holding = docs.where(likely).join(made, docs["doc_id"] == made["_found_id"])
    holding = holding.select(
        *(rewrite(docs["text"], made["_made"]).alias(c) if c == "text" else docs[c] for c in docs.columns), F.size(made["_made"]).alias("n_replaced")
    )
    others = docs.join(made, docs["doc_id"] == made["_found_id"], "left_anti")
    return holding.unionByName(others.withColumn("n_replaced", F.lit(0)))
