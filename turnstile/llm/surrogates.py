"""Personal data replaced by surrogates of the same type, gender, script and format.

A surrogate comes from a keyed permutation of the characters that carry the identity: digits
turn into digits, vowels into vowels, letters stay in their script, punctuation and case stay
where they are. As it is a permutation, two entities never get the same surrogate, and one
entity has the same surrogate in every document. What a permutation can't rule out is checked
on the distinct entities of the corpus: a surrogate that is itself a real entity, or given
names that meet. Those entities get another surrogate, which grows until one is free.

People are known by a title, a label such as "Name:" or their signature, and then wherever the
same text names them again. The words of a surname are entities of their own, so relatives keep a common surname. A given
name is chosen apart for each full name.
"""

from __future__ import annotations

import hashlib
import ipaddress
import math
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.tables import saved, table

# Characters that may replace each other: digits, then vowels and consonants of Latin, Cyrillic and Greek.
ALPHABETS = (
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
_PLACE = {c: (alphabet, i) for alphabet in ALPHABETS for i, c in enumerate(alphabet)}
#: Surrogates of the usual length that an entity tries before they grow.
SAME_LENGTH = 2

# Given names by gender and script, for people named with a title.
GIVEN = {
    ("f", "latin"): "anna maria laura sophie emma julia clara elena martha nina alice lucia irene carla eva sarah".split(),
    ("m", "latin"): "paul peter daniel thomas martin lucas david simon oscar felix hugo victor adam bruno mario louis".split(),
    ("f", "cyrillic"): "анна мария елена ольга ирина нина вера софия".split(),
    ("m", "cyrillic"): "иван пётр павел сергей андрей виктор олег борис".split(),
}
TITLES = {
    "mr": "m", "herr": "m", "señor": "m", "sr": "m", "monsieur": "m", "господин": "m", "г-н": "m",
    "dr": "n", "prof": "n", "professor": "n", "doctor": "n", "д-р": "n",
    "mrs": "f", "ms": "f", "miss": "f", "frau": "f", "señora": "f", "sra": "f", "madame": "f", "mme": "f", "госпожа": "f", "г-жа": "f",
}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IPV6 = re.compile(r"(?<![\w:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
_IBAN = re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_NUMBER = re.compile(
    r"(?<![\w.@+-])(?:"
    r"(?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?!\.?\w)"
    r"|(?P<ssn>\d{3}-\d{2}-\d{4})(?!\w)"
    r"|(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5})(?!\w)"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|(?:1[ .-]?)?\(\d{3}\) ?\d{3}[ .-]\d{4}|(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}"
    r"|\(?0\d{2,4}(?:\) ?|[ /-])\d{3,4}[ -]?\d{3,5}|0[1-9](?:[ .]\d\d){4})(?!\w)"
    r")"
)
_NAME_WORD = r"[^\W\d_a-zà-ÿа-яα-ω]\w+"
_NAME = rf"((?:{_NAME_WORD}[ -]){{0,2}}{_NAME_WORD})"
_DEGREE = r"(?:Dr|Prof|Professor|Doctor|Д-р)\b\.?"
_PERSON = re.compile(rf"\b(Mrs?|Ms|Miss|Herr|Frau|Señora?|Sra?|Monsieur|Madame|Mme|Г-н|Г-жа|Господин|Госпожа|Dr|Prof|Professor|Doctor|Д-р)\b\.? (?:{_DEGREE} )*{_NAME}")
_LABELLED = re.compile(rf"(?<![^\W\d_] )\b(?:(?:Full |First |Last )?[Nn]ame|Surname|Contact|Signed(?: by)?|Nombre|Nom|Имя): ?{_NAME}")
_SIGNED = re.compile(rf"\b(?:[Rr]egards|[Ss]incerely|[Yy]ours|[Tt]hanks|[Cc]heers|Grüßen|Grüße|[Ss]aludos|[Aa]tentamente|[Cc]ordialement|уважением)(?: yours)?[,.!]?\s*\n\s*{_NAME}(?=[ \t\r,.]*(?:\n|\Z))")
_NAME_WORDS = re.compile(_NAME_WORD)


def _gender(name: str) -> str:
    """The gender of a known given name, else ``n``."""
    given = name.lower().partition(" ")[0]
    return next((gender for (gender, _), names in GIVEN.items() if given in names), "n")


def _people(text: str) -> list[tuple[int, int, str]]:
    """Everyone who is introduced in the text, and all further places with their full name or surname."""
    found = []
    for m in _PERSON.finditer(text):
        gender = TITLES[m[1].lower()]
        found.append((m.start(2), m.end(2), f"person-{_gender(m[2]) if gender == 'n' else gender}"))
    known = {tuple(re.split("[ -]", text[start:end].lower())): kind for start, end, kind in reversed(found)}
    for m in (*(_LABELLED.finditer(text) if ":" in text else ()), *(_SIGNED.finditer(text) if "\n" in text else ())):
        kind = known.setdefault(tuple(re.split("[ -]", m[1].lower())), f"person-{_gender(m[1])}")
        found.append((m.start(1), m.end(1), kind))
    if not found:
        return found
    names = {text[start:end].lower() for start, end, _ in found}
    surnames = {word for name in names for word in re.split("[ -]", name.partition(" ")[2] or name)}
    places = [(m.start(), m.end(), m[0].lower()) for m in _NAME_WORDS.finditer(text)]
    for i, (start, end, word) in enumerate(places):
        for n in (3, 2):
            run = places[i : i + n]
            kind = known.get(tuple(w for _, _, w in run)) if len(run) == n else None
            if kind and all(b[0] - a[1] == 1 and text[a[1]] in " -" for a, b in zip(run, run[1:], strict=False)):
                found.append((start, run[-1][1], kind))
                break
        else:
            if word in surnames:
                found.append((start, end, "person-n"))
    return found


def _is_host_address(text: str) -> bool:
    """Whether the text is an IPv6 address with three groups or more, which ``::1`` or ``a::b`` in code are not."""
    try:
        return len(re.findall("[1-9a-f][0-9a-f]*", ipaddress.IPv6Address(text).compressed)) >= 3
    except ValueError:
        return False


def _iban_remainder(iban: str) -> int:
    """The remainder by 97 of an account number without spaces; 1 if its check digits are right."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of personal data, in order and without overlaps; a person's kind tells the gender."""
    found = []
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start and (text[start - 1].isalnum() or text[start - 1] in "_.+%-"):
                start -= 1
            if start < m.start():
                found.append((start, m.end(), "email"))
    if ":" in text:
        found += [(m.start(), m.end(), "ipv6") for m in _IPV6.finditer(text) if _is_host_address(m[0])]
    found += [(m.start(), m.end(), "iban") for m in _IBAN.finditer(text) if _iban_remainder(m[0].replace(" ", "")) == 1]
    found += [(m.start(), m.end(), m.lastgroup) for m in _NUMBER.finditer(text) if m.lastgroup != "ip" or all(int(x) < 256 for x in m[0].split("."))]
    found += _people(text)
    found.sort(key=lambda entity: (entity[0], -entity[1]))
    kept, end = [], 0
    for entity in found:
        if entity[0] >= end:
            kept.append(entity)
            end = entity[1]
    return kept


def canonical(entity: str, kind: str) -> str:
    """What all spellings of one entity share: case, separators and the country code 1 don't count."""
    if kind == "ipv6":
        return ipaddress.IPv6Address(entity).compressed
    if kind == "iban":
        return entity.replace(" ", "").lower()
    if kind not in ("card", "phone", "ssn"):
        return entity.lower()
    digits = "".join(re.findall(r"\d", entity))
    return digits[1:] if _has_code_1(digits, kind) else digits


def _has_code_1(digits: str, kind: str) -> bool:
    return kind == "phone" and len(digits) == 11 and digits[0] == "1"


def _permuted(number: int, high: int, low: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of the numbers below ``high * low``: Feistel rounds on the two digits."""
    a, b = divmod(number, low)
    for r in range(8):
        of = hashlib.blake2b(f"{tweak}|{r}|{a if r % 2 else b}".encode(), key=key, digest_size=32).digest()
        if r % 2:
            b = (b + int.from_bytes(of, "little")) % low
        else:
            a = (a + int.from_bytes(of, "little")) % high
    return a * low + b


@lru_cache(maxsize=1 << 16)
def _place(character: str) -> tuple[str, int] | None:
    """The alphabet of a character and its place there; None for what isn't replaced.

    Letters without an alphabet above take those of their script and case that stand near them in Unicode.
    """
    if character in _PLACE or not character.isalpha():
        return _PLACE.get(character)
    kind = lambda c: (unicodedata.category(c), unicodedata.name(c, "").split(" ")[0])
    low = ord(character) & ~127
    alphabet = "".join(c for c in map(chr, range(low, low + 128)) if c not in _PLACE and c == c.lower() and kind(c) == kind(character))
    return (alphabet, alphabet.index(character)) if character in alphabet else None


def _grown(text: str, more: int) -> str:
    """The text with ``more`` characters after it, which repeat its own."""
    own = [c for c in text if (place := _place(c)) and len(place[0]) > 1]
    return text + "".join(islice(cycle(own or "an"), more))


def _scrambled(text: str, key: bytes, tweak: str) -> str:
    """Replace every character that has an alphabet, as one number, so that each depends on all."""
    spots = [(i, *place) for i, c in enumerate(text) if (place := _place(c))]
    out = list(text)
    while spots:
        # Very long runs go in parts of up to 64 characters, each tied to what stands before it.
        part, spots = spots[:64], spots[64:]
        number = 0
        for _, alphabet, at in part:
            number = number * len(alphabet) + at
        half = len(part) // 2
        high, low = (math.prod(len(alphabet) for _, alphabet, _ in x) for x in (part[:half], part[half:]))
        shape = "".join(str(ALPHABETS.index(alphabet)) if alphabet in ALPHABETS else alphabet[0] for _, alphabet, _ in part)
        number = _permuted(number, high, low, key, f"{tweak}|{shape}|{text[: part[0][0]]}")
        for i, alphabet, _ in reversed(part):
            number, at = divmod(number, len(alphabet))
            out[i] = alphabet[at]
    return "".join(out)


def surrogate(name: str, kind: str, key: bytes, attempt: int = 0) -> str:
    """The surrogate of a canonical entity, in canonical form; late attempts are longer than the entity."""
    tweak, more = f"{kind}|{attempt}", max(0, attempt - SAME_LENGTH)
    if kind == "ip":
        number = _permuted(int.from_bytes(bytes(map(int, name.split("."))), "big"), 1 << 16, 1 << 16, key, tweak)
        return ".".join(map(str, number.to_bytes(4, "big"))) + ("." + _scrambled("0" * more, key, f"{tweak}|{name}") if more else "")
    if kind == "ipv6":
        # Groups of zeros stay, and no other becomes one, so the short form keeps its shape.
        groups = name.split(":")
        spots = [i for i, group in enumerate(groups) if group.strip("0")]
        number = sum((int(groups[i], 16) - 1) * 65535**n for n, i in enumerate(spots))
        number = _permuted(number, 65535 ** (len(spots) // 2), 65535 ** (len(spots) - len(spots) // 2), key, f"{tweak}|{len(spots)}")
        for i in spots:
            number, group = divmod(number, 65535)
            groups[i] = f"{group + 1:x}"
        return ":".join(groups)
    if kind == "iban":
        body = _scrambled(_grown(name[4:], more), key, f"{tweak}|{name[:2]}")
        return f"{name[:2]}{98 - _iban_remainder(f'{name[:2]}00{body}'):02}{body}"
    if kind == "email":
        stem, _, top = name.rpartition(".")
        local, _, host = stem.partition("@")
        return f"{_scrambled(f'{_grown(local, more)}@{host}', key, f'{tweak}|{top}')}.{top}"
    if kind == "card":
        # The last digit keeps its distance from the check digit, so valid numbers stay valid.
        body = name[0] + _scrambled(_grown(name[1:-1], more), key, f"{tweak}|{name[0]}")
        return body + str((int(name[-1]) - _check_digit(name[:-1]) + _check_digit(body)) % 10)
    if kind.startswith("given"):
        # Only the given name is replaced here; the surname tells apart whom it belongs to.
        given, _, rest = name.partition(" ")
        names = GIVEN.get((kind[-1], _script(given)))
        if not names:
            return f"{_scrambled(_grown(given, more), key, tweak)} {rest}"
        spot = names.index(given) if given in names else _drawn(given, key)
        further = [names[_drawn(f"{tweak}|{i}|{name}", key) % len(names)] for i in range(more)]
        return " ".join([names[(spot + 1 + attempt) % len(names)], *further, rest])
    return _scrambled(_grown(name, more), key, tweak)


def _drawn(text: str, key: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), key=key, digest_size=4).digest(), "little")


def _script(name: str) -> str:
    return next((unicodedata.name(c, "").split(" ")[0].lower() for c in name if c.isalpha()), "")


def _check_digit(body: str) -> int:
    total = 0
    for i, c in enumerate(reversed(body)):
        total += int(c) if i % 2 else sum(divmod(2 * int(c), 10))
    return -total % 10


def dressed(name: str, entity: str, kind: str) -> str:
    """A canonical surrogate in the format of the entity that it replaces."""
    if kind in ("card", "phone", "ssn"):
        digits = iter("1" + name if _has_code_1("".join(re.findall(r"\d", entity)), kind) else name)
        return "".join(next(digits) if c.isdigit() else c for c in entity) + "".join(digits)
    if kind == "iban":
        characters = iter(name.upper())
        return "".join(c if c == " " else next(characters) for c in entity) + "".join(characters)
    if kind == "ipv6":
        return name.upper() if re.search("[A-F]", entity) else name
    if kind.startswith("person"):
        return name.upper() if entity.isupper() else re.sub(r"(^|[ -])(\w)", lambda m: m[1] + m[2].upper(), name)
    return "".join(c.upper() if i < len(entity) and entity[i].isupper() else c for i, c in enumerate(name))


def _country_digits(entity: str, kind: str) -> int:
    """Leading digits of a phone number that stay: its country code, or the 0 before an area code."""
    if kind == "phone" and entity.lstrip("(")[0] == "0":
        return 1
    m = re.match(r"\+(?!1\D)(\d{1,3})(?=[ .(-])", entity) if kind == "phone" else None
    return len(m[1]) if m else 0


def _parts(entity: str, kind: str) -> list[tuple[str, str, int]]:
    """``kind, name, country`` of all that gets a surrogate of its own: a full name also has its surname's words."""
    name = canonical(entity, kind)
    if not kind.startswith("person"):
        return [(kind, name, _country_digits(entity, kind))]
    _, space, rest = name.partition(" ")
    surname = [("surname", word, 0) for word in re.split("[ -]", rest or name) if word]
    return [(f"given-{kind[-1]}", name, 0), *surname] if space else surname


def replace_entities(text: str, key: bytes, settled: dict[str, str]) -> tuple[str, int]:
    """The text with surrogates, and how many were put in; ``settled`` overrides single ones by kind and name."""
    out, at = [], 0
    entities = find_entities(text)
    for start, end, kind in entities:
        entity = text[start:end]
        new = [settled.get(f"{k}:{name}") or name[:country] + surrogate(name[country:], k, key) for k, name, country in _parts(entity, kind)]
        if kind.startswith("person"):
            name = canonical(entity, kind)
            _, space, rest = name.partition(" ")
            given = new.pop(0).removesuffix(rest) if space else ""
            words = iter(new)
            new = [given + re.sub("[^ -]+", lambda _, words=words: next(words), rest or name)]
        out += [text[at:start], dressed(new[0], entity, kind)]
        at = end
    return "".join(out) + text[at:], len(entities)


def _distinct_entities(key: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for text, mark in zip(batch.column("text"), batch.column("mark").to_pylist(), strict=True):
                text = text.as_py() or ""
                parts = {part for start, end, kind in find_entities(text) for part in _parts(text[start:end], kind)}
                rows |= {(mark, kind, name, country, name[:country] + surrogate(name[country:], kind, key)) for kind, name, country in parts}
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.int32(), pa.string()), strict=True)], ["mark", "kind", "name", "country", "surrogate"])

    return run


def _taken(entities: DataFrame) -> DataFrame:
    """Entities whose surrogate is a real entity, or that of a smaller entity."""
    real = entities.select("kind", F.col("name").alias("surrogate")).distinct()
    shared = entities.groupBy("kind", "surrogate").agg(F.min("name").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    not_first = entities.join(shared, ["kind", "surrogate"]).where("name <> first").drop("first")
    return entities.join(real, ["kind", "surrogate"], "left_semi").unionByName(not_first).select(entities.columns).distinct()


def settle_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind, name, surrogate`` for the entities that need another surrogate than their first one.

    As surrogates grow from one attempt to the next, there is a free one for every entity.
    """

    @F.arrow_udf("string")
    def again(kind: pa.Array, name: pa.Array, country: pa.Array, attempt: pa.Array) -> pa.Array:
        rows = zip(kind.to_pylist(), name.to_pylist(), country.to_pylist(), attempt.to_pylist(), strict=True)
        return pa.array([n[:c] + surrogate(n[c:], k, key, a) for k, n, c, a in rows], pa.string())

    current, moved = entities, None
    for attempt in count(1):
        taken = saved(_taken(current), "taken_surrogates")
        if taken.isEmpty():
            return moved if moved is not None else taken.select("kind", "name", "surrogate")
        renewed = taken.withColumn("surrogate", again("kind", "name", "country", F.lit(attempt)))
        current = saved(current.join(taken.select("kind", "name"), ["kind", "name"], "left_anti").unionByName(renewed), "entities")
        moved = current.join(entities, ["kind", "name", "surrogate"], "left_anti").select("kind", "name", "surrogate")


def pseudonymised(documents: DataFrame, key: bytes) -> DataFrame:
    """The same rows and columns with surrogates in ``text``, and ``n_entities``.

    Found are e-mail and IP addresses, phone, card, account (IBAN) and social security numbers,
    and people who are named after a title or label or sign the text, with all further mentions.
    Null texts stay null with 0 entities. A column ``n_entities`` of the input is replaced.
    """
    mark = F.xxhash64("text")
    found = saved(documents.select("text", mark.alias("mark")).mapInArrow(_distinct_entities(key), "mark long, kind string, name string, country int, surrogate string"), "entities")
    moved = settle_collisions(found.drop("mark").dropDuplicates(["kind", "name"]), key)
    moved = found.select("mark", "kind", "name").join(moved, ["kind", "name"]).groupBy("mark").agg(F.collect_set(F.struct(F.concat_ws(":", "kind", "name").alias("entity"), "surrogate")).alias("settled"))
    moved = saved(moved.select(F.col("mark").alias("__mark"), F.col("settled").alias("__settled")), "moved_surrogates")

    @F.arrow_udf("text string, n_entities int")
    def replace(texts: pa.Array, settled: pa.Array) -> pa.Array:
        rows = [(None, 0) if t is None else replace_entities(t, key, {x["entity"]: x["surrogate"] for x in s or ()}) for t, s in zip(texts.to_pylist(), settled.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32())], ["text", "n_entities"])

    # The table of exceptions is nearly always empty; Spark sees its size and broadcasts it or not.
    joined = documents.join(moved, mark == F.col("__mark"), "left").withColumn("__new", replace("text", "__settled"))
    columns = [F.col("__new.text").alias("text") if c == "text" else F.col(c) for c in documents.columns if c != "n_entities"]
    return joined.select(*columns, F.col("__new.n_entities").alias("n_entities"))


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return pseudonymised(table(spark, data_dir, "documents").select("doc_id", "text"), key=b"corpus-surrogates")
