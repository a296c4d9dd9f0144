"""Replace personal data by surrogates that look alike and stay distinct.

1. Patterns find e-mail addresses, phone, card and account numbers, IP addresses,
   credentials and names after a title, with their place in the text. The words of
   these names are then looked up in the whole text, to find them without a title.
2. Every distinct entity gets a surrogate drawn from a keyed hash. It has the
   type and format of the original: digits for digits, letters for letters of
   the same script, a valid card number for a valid one, a woman's name for a
   woman's. A name that is written in several roles has the most frequent one everywhere.
3. A collision check runs over all entities: if two share a surrogate, or a
   surrogate is some other entity's real value, all but the first draw again,
   until none is left. Mail addresses, secrets and names grow longer once the short
   ones are taken; numbers can't, and trade places where too few are free. So different entities stay different, and one entity has
   one surrogate in the whole corpus, however it is written.
4. The surrogates are put in the places of the originals, in their formatting.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.frames import narrow, restored, with_row, written

NUMBERS = re.compile(
    r"(?<![\w.])(?:"
    r"(?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?![\w]|\.\d)"
    r"|(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])"
    r"|(?P<card>\d(?:[ -]?\d){12,18})(?![\w-])"
    r"|(?P<phone>\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}"
    r"|0\d{2,4}[ -]\d{6,8}|0\d{1,4}(?P<gap>[ .-])\d{2,4}(?:(?P=gap)\d{2,4}){1,3})(?![\w-])"
    r")|(?<![\w.])(?P<plus>\(\d{3}\) ?\d{3}[ .-]\d{4})(?![\w-])"
)
EMAIL = re.compile(r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+")
IBAN = re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b")
SECRET = re.compile(
    r"(?i:\b(?:token|password|passwd|pwd|secret|api[_-]?key|access[_-]?key)\b[\"']?\s*[=:]\s*[\"']?)(?P<value>[\w\-+/=.]{8,})"
    r"|\b(?P<key>(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9]{20,})\b"
)
SECRET_HINTS = ("token", "passw", "pwd", "secret", "key", "akia", "asia", "gh", "sk-")
# Titles that say whose name follows: f, m, or n for either.
TITLES = {
    "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Mme": "f", "Señora": "f", "Sra": "f", "госпожа": "f", "κυρία": "f",
    "Mr": "m", "Sir": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "Sr": "m", "господин": "m", "κύριος": "m",
    "Dr": "n", "Prof": "n",
}
_WORD = r"[^\W\d_][^\W\d_'’\-]*(?:['’\-][^\W\d_]+)*"
NAME = re.compile(rf"\b(?P<title>{'|'.join(TITLES)})\b\.?(?P<name>(?: {_WORD}){{1,3}})")
POSSESSIVE = re.compile("(?<=.)['’][sS]$")
# Syllables and endings of made-up names, by script: starts, vowels, then female, male and neutral endings.
SYLLABLES = {
    "latin": ("b d f g k l m n p r s t v".split(), "a e i o u".split(), ["na", "ra", "lia"], ["n", "rd", "s"], ["ll", "m", "rt"]),
    "cyrillic": ("б в г д к л м н п р с т".split(), "а е и о у".split(), ["на", "ра", "лия"], ["н", "рд", "с"], ["лл", "м", "рт"]),
    "greek": ("β γ δ κ λ μ ν π ρ σ τ".split(), "α ε η ι ο".split(), ["να", "ρα", "λια"], ["νος", "ρης", "σος"], ["λης", "μας", "ρας"]),
}
# Rounds of drawing after which numbers without a free surrogate trade places.
ROUNDS = 20
FOUND = "doc_id long, text_hash long, start int, stop int, kind string, entity string"


def script_of(word: str) -> str:
    first = ord(word[0])
    return "cyrillic" if 0x400 <= first < 0x530 else "greek" if 0x370 <= first < 0x400 else "latin"


def digits_of(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def luhn_gap(digits: str) -> int:
    """What the last digit would need to add for a valid card number; 0 if it is valid."""
    doubled = (int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """``start, stop, kind, entity`` of all personal data, in order and without overlaps.

    ``entity`` is the value without its formatting: digits only, lower case, no country
    code for North American numbers. Each word of a name is an entity, so a
    family name alone has the surrogate it has in the full name, with a title or without.
    """
    found: list[tuple[int, int, str, str]] = []
    if "@" in text:
        found += [(m.start(), m.end(), "email", m[0].lower()) for m in EMAIL.finditer(text)]
    low = text.lower()
    if any(h in low for h in SECRET_HINTS):
        for m in SECRET.finditer(text):
            group = "value" if m["value"] else "key"
            found.append((m.start(group), m.end(group), "secret", m[group]))
    if re.search(r"\d\d", text):
        for m in NUMBERS.finditer(text):
            kind, digits = m.lastgroup, digits_of(m[0])
            if kind == "ip":
                if all(int(part) < 256 for part in m[0].split(".")):
                    found.append((m.start(), m.end(), "ip", m[0]))
            elif kind in ("phone", "plus"):
                if len(digits) < 9 and digits[0] == "0":
                    continue  # a date, such as 01.02.2024
                found.append((m.start(), m.end(), "phone", digits[1:] if len(digits) == 11 and digits[0] == "1" else digits))
            else:
                found.append((m.start(), m.end(), kind, digits))
        found += [(m.start(), m.end(), "iban", m[0].replace(" ", "")) for m in IBAN.finditer(text)]
    if any(t in text for t in TITLES):
        named: dict[str, str] = {}
        for m in NAME.finditer(text):
            words = [w for w in re.finditer(r"\S+", m["name"])]
            words = words[: next((i for i, w in enumerate(words) if not w[0][0].isupper()), len(words))]
            for i, w in enumerate(words):
                role = "family" if i == len(words) - 1 else "given-" + TITLES[m["title"]]
                at, word = m.start("name") + w.start(), POSSESSIVE.sub("", w[0])
                found.append((at, at + len(word), f"{role}-{script_of(word)}", word.lower()))
                named.setdefault(word.lower(), found[-1][2])
        if named:
            again = "|".join(map(re.escape, sorted(named, key=len, reverse=True)))
            for m in re.finditer(rf"(?<![^\W_])(?:{again})(?![^\W_])", text, re.IGNORECASE):
                if m[0][0].isupper() and (kind := named.get(m[0].lower())):
                    found.append((m.start(), m.end(), kind, m[0].lower()))
    kept: list[tuple[int, int, str, str]] = []
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if not kept or entity[0] >= kept[-1][1]:
            kept.append(entity)
    return kept


def _stream(secret: bytes, kind: str, entity: str, attempt: int) -> Iterator[int]:
    """Endless keyed pseudo-random numbers for one entity."""
    block = 0
    while True:
        digest = blake2b(f"{kind}\0{entity}\0{attempt}\0{block}".encode(), key=secret, digest_size=64).digest()
        yield from (int.from_bytes(digest[i : i + 4], "little") for i in range(0, 64, 4))
        block += 1


def draw_surrogate(secret: bytes, kind: str, entity: str, attempt: int) -> str:
    """A surrogate for ``entity`` with its type and format; another one for each ``attempt``."""
    numbers = _stream(secret, kind, entity, attempt)

    def alike(text: str, fixed: int = 0) -> str:
        """Digits for digits, letters for letters of the same case; hexadecimal stays hexadecimal."""
        pools = ("0123456789abcdef",) * 3 if kind == "secret" and re.fullmatch("[0-9a-f]+", text) else (
            "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
        swap = lambda c: pools[0 if c.isdigit() else 1 if c.islower() else 2]
        return text[:fixed] + "".join((p := swap(c))[next(numbers) % len(p)] if c.isalnum() else c for c in text[fixed:])

    more = alike("x" * (attempt // 4))
    if kind == "email":
        name, _, domain = entity.partition("@")
        host, _, top = domain.rpartition(".")
        return f"{alike(name)}{more}@{alike(host)}.{top}"
    if kind == "ip":
        first, *rest = (next(numbers) for _ in range(4))
        return ".".join(map(str, (1 + first % 223, *(n % 256 for n in rest))))
    if kind == "card":
        body = alike(entity[:-1], 1)
        valid = luhn_gap(body + "0")
        return body + str((valid + (0 if luhn_gap(entity) == 0 else 1 + next(numbers) % 9)) % 10)
    if kind == "secret":
        return alike(entity, next((len(p) for p in ("AKIA", "ASIA", "ghp_", "sk-") if entity.startswith(p)), 0)) + more
    if kind == "iban":
        return alike(entity, 2)
    if "-" in kind:
        starts, vowels, *endings = SYLLABLES[kind.rpartition("-")[2]]
        ending = endings["fmn".index(kind.split("-")[1])] if kind.startswith("given") else endings[2]
        pick = lambda choices: choices[next(numbers) % len(choices)]
        syllables = 2 + attempt // 4  # longer names once the short ones are taken
        return "".join(pick(starts) + pick(vowels) for _ in range(syllables)) + pick(ending)
    return alike(entity)


def formatted(kind: str, surrogate: str, original: str) -> str:
    """``surrogate`` written as ``original`` is: same separators and capitals."""
    if kind in ("phone", "card", "ssn", "iban"):
        left = list(surrogate)
        out = [left.pop() if c.isalnum() and left else c for c in reversed(original)]
        return "".join(reversed(out))
    if original.isupper() and kind != "secret":
        return surrogate.upper()
    return surrogate.capitalize() if "-" in kind and original[0].isupper() else surrogate


def pool(kind: str) -> Column:
    """What a surrogate must be distinct among: all names, or all entities of one kind."""
    return F.when(F.contains(kind, F.lit("-")), "name").otherwise(F.col(kind))


def _traded(left: DataFrame) -> DataFrame:
    """Give entities of equal kind and length each other's values, which no other entity has as its surrogate."""
    alike = Window.partitionBy("pool", F.char_length("entity"))
    following = F.coalesce(F.lead("entity").over(alike.orderBy("entity")), F.min("entity").over(alike))
    return left.withColumn("surrogate", following).where("surrogate != entity").select("pool", "entity", "surrogate")


def choose_surrogates(entities: DataFrame, secret: bytes) -> DataFrame:
    """``pool, entity, surrogate`` for ``kind, entity``: no surrogate twice, none an entity's real value.

    An entity that comes with several kinds, as names do, takes the most frequent one. Where so many
    numbers of a format are real that free ones are hardly found, real values trade places.
    """

    def draw(attempt: int):
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                drawn = [draw_surrogate(secret, k.as_py(), e.as_py(), attempt) for k, e in zip(batch.column(1), batch.column(2))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(drawn, pa.string())], ["pool", "kind", "entity", "surrogate"])
        return each

    counted = entities.groupBy("kind", "entity").agg(F.count(F.lit(1)).alias("n"))
    left = written(counted.groupBy(pool("kind").alias("pool"), "entity").agg(F.max_by("kind", F.struct("n", "kind")).alias("kind"))
                   .select("pool", "kind", "entity"), "entities")
    attempt, done = 0, None
    taken = left.select("pool", F.col("entity").alias("surrogate"))
    while True:
        drawn = written(left.mapInArrow(draw(attempt), "pool string, kind string, entity string, surrogate string"), "drawn_surrogates")
        free = drawn.groupBy("pool", "surrogate").agg(F.min("entity").alias("entity")).join(taken, ["pool", "surrogate"], "left_anti")
        if attempt >= ROUNDS:
            traded = _traded(left)
            free = free.join(traded, ["pool", "entity"], "left_anti").unionByName(traded)
        won = written(free.select("pool", "entity", "surrogate"), "surrogates")
        done = won if done is None else done.unionByName(won)
        left = written(drawn.join(won, ["pool", "entity"], "left_anti").select("pool", "kind", "entity"), "open_entities")
        if left.isEmpty():
            return done
        taken, attempt = taken.unionByName(won.select("pool", "surrogate")), attempt + 1


def entity_places(docs: DataFrame) -> DataFrame:
    """Where each text has personal data: ``doc_id, text_hash, start, stop, kind, entity``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string()]
        for batch in batches:
            rows = [(key.as_py(), mark.as_py(), *e) for key, mark, text in zip(*batch.columns) for e in find_entities(text.as_py())]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in FOUND.split(", ")])

    rows = narrow(docs, "doc_id", "text").where("text IS NOT NULL")
    return rows.select(F.col("doc_id").cast("long"), F.xxhash64("text"), F.col("text").cast("string")).mapInArrow(find, FOUND)


def replace_personal_data(docs: DataFrame, secret: bytes) -> DataFrame:
    """The rows of ``docs`` with all personal data in ``text`` replaced.

    The same ``secret`` (1 to 64 bytes) gives the same first draws; keep it private. A null
    text stays null. Text outside the entities is unchanged.
    """
    places = written(entity_places(docs), "entity_places")
    chosen = choose_surrogates(places.select("kind", "entity"), secret)
    edits = places.distinct().withColumn("pool", pool("kind")).join(chosen, ["pool", "entity"]).groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop", "kind", "surrogate"))).alias("_edits")
    ).withColumnsRenamed({"doc_id": "_of", "text_hash": "_hash"})

    @F.pandas_udf("string")
    def edited(texts, edits):
        import pandas as pd

        def one(text, changes):
            if changes is None or text is None:
                return text
            parts, at = [], 0
            for c in changes:
                parts += [text[at : c["start"]], formatted(c["kind"], c["surrogate"], text[c["start"] : c["stop"]])]
                at = c["stop"]
            return "".join(parts) + text[at:]

        return pd.Series([one(t, e) for t, e in zip(texts, edits)], dtype=object)

    rows = with_row(docs, "doc_id", "text")
    # Edits grow with the texts, so both sides are always shuffled, however small.
    joined = rows.join(edits.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_of")) & (F.xxhash64("text") == F.col("_hash")), "left")
    # Only texts with an entity pass through Python.
    text = F.when(F.col("_edits").isNotNull(), edited("text", "_edits")).otherwise(F.col("text"))
    return restored(joined.select("_row", text.alias("_text")), docs.columns, text=F.col("_text"))
