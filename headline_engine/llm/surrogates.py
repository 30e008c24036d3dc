"""Replacing personal data by surrogates of the same kind, script, gender and format.

Names, e-mail addresses, phone and card numbers, bank accounts, network
addresses and secrets are found in the text.  A keyed hash of the value draws
its surrogate, so a value has the same surrogate in all documents and nobody
without the key can tell the value.  Before anything is replaced, all values of
the corpus are checked: where two values would share a surrogate, or a surrogate
is itself a value of the corpus, a new one is drawn.  Listed given names change
places within their list instead, which keeps them apart without a check.
"""

from __future__ import annotations

import hmac
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_engine.llm.links import written
from headline_engine.llm.words import pieces
from headline_engine.session import configure, ship_package
from headline_engine.sources.tables import read_table

# Given names by script and gender; a name's surrogate is another name of its list.
GIVEN = {
    ("latin", "f"): "Anna Barbara Carmen Charlotte Claire Elena Elizabeth Emily Emma Hannah Isabelle Jennifer Julia Karen Laura "
    "Linda Lucia Maria Marie Mary Patricia Sarah Sofia Sophie Susan Ursula",
    ("latin", "m"): "Alexander Andreas Antonio Carlos Daniel David François Hans James Javier Jean John José Juan Jürgen Klaus "
    "Luis Michael Miguel Paul Peter Philippe Pierre Richard Robert Stefan Thomas William",
    ("cyrillic", "f"): "Анна Елена Екатерина Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    ("cyrillic", "m"): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей Юрий",
}
GIVEN = {kind: names.split() for kind, names in GIVEN.items()}
# Titles that stand before a name, by the gender that they tell ("" for either).
TITLES = {
    "f": "Mrs Ms Miss Frau Mme Madame Mlle Sra Señora Srta Госпожа",
    "m": "Mr Herr M Monsieur Sr Señor Господин",
    "": "Dr Prof",
}
# Syllables that surrogate surnames are made of, by script.
SYLLABLES = {
    "latin": "bar bel dor fen gal har kel lan lor mar mon nor pel ran ros sal ser tal tor val ver vin wen wil".split(),
    "cyrillic": "бар бел вер вол гор дан зар кар кол лан лев мар мор нар пав рад рос сав сел тар тер тол фед яр".split(),
}
_TITLE = "|".join(name for names in TITLES.values() for name in names.split())
_KNOWN = "|".join(name for names in GIVEN.values() for name in names)
_CAPITAL = r"[^\W\d_a-zа-яёß-öø-ÿ]"
_SURNAME = rf"{_CAPITAL}(?:['’]{_CAPITAL})?[^\W\d_]+(?:-[^\W\d_]+)?"
_INITIALS = rf"(?:{_CAPITAL}\. *)*"
PATTERN = re.compile(
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,})"
    r"|(?P<secret>(?:(?<=[=:]\s[\"'])|(?<=[=:][\"'])|(?<=token=)|(?<=token:\s))[\w/+-]{16,}={0,2}|\b(?:AKIA|ASIA|ghp_|gho_|xox[bp]-|sk-)[\w-]{12,})"
    r"|(?P<address>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    r"|(?P<account>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<card>(?<![\d.,])\d(?:[ -]?\d){12,18}(?![\d]))"
    r"|(?P<phone>(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,12}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|\d{3}-\d{2}-\d{4})(?!\d))"
    # After a title every capitalised word belongs to the name; else a listed given name starts it and one surname ends it.
    rf"|\b(?:(?:{_TITLE})\b\.? +)++(?P<titled>{_INITIALS}{_SURNAME}(?: +{_INITIALS}{_SURNAME})*)"
    rf"|\b(?P<name>(?:(?:{_KNOWN}) +{_INITIALS})+{_SURNAME})"
)
# A text without any of these holds nothing that PATTERN finds.  Arrow's \b and \s know ASCII only, so neither is used.
_HINT = rf"(?s)\p{{Nd}}|@|[=:].?[\"']|token|AKIA|ASIA|gh[po]_|xox|sk-|(?:{_TITLE})\.? |(?:{_KNOWN}) "
# The words of a name; initials stay.
_PART = re.compile(_SURNAME)
_LISTED = {name for names in GIVEN.values() for name in names}
KINDS = ("email", "secret", "address", "account", "card", "phone")


def _stream(key: bytes, kind: str, value: str, attempt: int) -> int:
    """A large number drawn by the key for a value; another for each attempt."""
    return int.from_bytes(b"".join(
        hmac.digest(key, f"{kind}\0{attempt}\0{part}\0{value}".encode("utf-8", "surrogatepass"), sha256) for part in range(2 + len(value) // 40)
    ))


def _luhn(digits: str) -> int:
    """The check digit that follows ``digits`` in a valid card number."""
    doubled = (int(d) * (2 - n % 2) for n, d in enumerate(reversed(digits)))
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def _valid_card(value: str) -> bool:
    """Whether the last digit fits the others, as it does on a card and seldom in other long numbers."""
    digits = re.sub(r"\D", "", value)
    return _luhn(digits[:-1]) == int(digits[-1])


def _like(value: str, number: int) -> str:
    """Letters become letters of the same case, digits digits; hexadecimal text stays hexadecimal."""
    letters = 6 if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value.replace(" ", "")) else 26
    out = []
    for c in value:
        if c.isdigit():
            number, n = divmod(number, 10)
            c = str(n)
        elif c.isalpha():
            number, n = divmod(number, letters)
            c = chr((65 if c.isupper() else 97) + n)
        out.append(c)
    return "".join(out)


def identity(kind: str, value: str) -> str:
    """What stays the same however a value is written: case and, in numbers, separators do not count."""
    if kind == "secret":
        return value
    if kind in ("card", "phone", "account"):
        return re.sub(r"[^\w+]", "", value).casefold()
    return value.casefold()


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The surrogate of one value of a kind of ``KINDS``, ``given`` or ``surname``."""
    number = _stream(key, kind, identity(kind, value), attempt)
    if kind == "email":
        local, _, domain = value.partition("@")
        # Reserved domains belong to nobody; addresses of one domain stay together.
        place = _stream(key, "domain", domain.casefold(), 0)
        return f"{_like(local, number)}@{_like('aaaaaa', place)}.example.{('com', 'net', 'org')[place % 3]}"
    if kind == "address":
        return ".".join(str(1 + (number >> 8 * n) % 254) for n in range(4))
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        drawn = str(1 + number % 9) + _like(digits[1:-1], number // 9)
        drawn += str((_luhn(drawn) + int(digits[-1]) - _luhn(digits[:-1])) % 10)
        left = iter(drawn)
        return "".join(next(left) if c.isdigit() else c for c in value)
    if kind == "phone":
        # Country codes have one digit only if it is 1 or 7.
        keep = re.match(r"\+(?:[17]|\d\d)|", value)[0]
        return keep + _like(value[len(keep) :], number)
    if kind == "account":
        return value[:2] + _like(value[2:], number)
    if kind == "given":
        return _given(key)[value]
    if kind == "surname":
        return "-".join(_surname(part, _stream(key, kind, part.casefold(), attempt)) for part in value.split("-"))
    return _like(value, number)


@lru_cache(maxsize=4)
def _given(key: bytes) -> dict[str, str]:
    """Each listed given name's surrogate: the next in its list, in an order that the key decides.

    So no two names share a surrogate and none is its own.
    """
    found = {}
    for names in GIVEN.values():
        order = sorted(names, key=lambda name: _stream(key, "given", name, 0))
        found |= zip(order, order[1:] + order[:1])
    return found


def _surname(value: str, number: int) -> str:
    script = "cyrillic" if re.search("[а-яА-Я]", value) else "latin"
    parts = SYLLABLES[script]
    made = ""
    for _ in range(4):
        number, n = divmod(number, len(parts))
        made += parts[n]
    if script == "cyrillic":
        made += "ова" if value.casefold().endswith(("а", "я")) else "ов"
    return made.upper() if value.isupper() else made.capitalize()


def entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, value) of everything to replace, in order; a name gives its parts."""
    for found in PATTERN.finditer(text):
        kind = found.lastgroup
        if kind == "card" and not _valid_card(found[kind]):
            continue
        if kind not in KINDS:
            start, end = found.span(kind)
            for part in _PART.finditer(text, start, end):
                given = part.end() < end and part[0] in _LISTED
                yield *part.span(), "given" if given else "surname", part[0]
        else:
            yield *found.span(kind), kind, found[kind]


def _hinted(text: pa.Array) -> list[bool]:
    return pc.fill_null(pc.match_substring_regex(text, _HINT), False).to_pylist()


def _listed(key: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        text = piece.column("text")
        rows = [
            (doc, kind, identity(kind, value), identity(kind, surrogate(key, kind, value)).casefold())
            for doc, text, hint in zip(piece.column("doc_id").to_pylist(), text.to_pylist(), _hinted(text)) if hint
            for _, _, kind, value in entities(text) if kind != "given"
        ]
        columns = zip(*rows) if rows else [[]] * 4
        types = (pa.int64(), pa.string(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "kind", "value", "drawn"])


def _replaced(key: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        text = piece.column("text")
        out, counts = text.to_pylist(), []
        redrawn = piece.column("redrawn").to_pylist()
        for n, hint in enumerate(_hinted(text)):
            parts, at, count = [], 0, 0
            again = dict(redrawn[n] or ()) if hint else {}
            for start, end, kind, value in entities(out[n]) if hint else ():
                attempt = again.get(f"{kind} {identity(kind, value)}", 0)
                parts += [out[n][at:start], surrogate(key, kind, value, attempt)]
                at, count = end, count + 1
            if count:
                out[n] = "".join([*parts, out[n][at:]])
            counts.append(count)
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(out, pa.string()), pa.array(counts, pa.int64())], ["doc_id", "text", "replaced"]
        )


def _redraw(key: bytes, frames):
    for frame in frames:
        frame["drawn"] = [identity(k, surrogate(key, k, v, a)).casefold() for k, v, a in zip(frame["kind"], frame["value"], frame["attempt"])]
        yield frame


def redrawn_values(values: DataFrame, key: bytes) -> DataFrame:
    """Rows (kind, value, attempt) for values whose first surrogate is not theirs alone.

    ``values`` has the distinct (kind, value, drawn).  Each round keeps, of the
    values that share a surrogate, the smallest; the others draw again, as do
    all whose surrogate is a value of the corpus.  Only those go into the next round.
    """
    settled, shape = None, "kind string, value string, drawn string, attempt int"
    taken = values.select("kind", "drawn")
    left, attempt = values, 0
    while True:
        first = left.groupBy("kind", "drawn").agg(F.min("value").alias("first"), F.count("*").alias("n"))
        real = values.select("kind", F.col("value").alias("drawn"), F.lit(True).alias("real"))
        judged = left.join(first, ["kind", "drawn"]).join(real, ["kind", "drawn"], "left")
        if attempt:
            judged = judged.join(taken.distinct().withColumn("used", F.lit(True)), ["kind", "drawn"], "left")
            clash = F.col("real").isNotNull() | F.col("used").isNotNull() | (F.col("value") != F.col("first"))
            settled_now = judged.where(~clash).select("kind", "value", "drawn", F.lit(attempt).alias("attempt"))
            settled = settled_now if settled is None else settled.union(settled_now)
            taken = taken.union(left.select("kind", "drawn"))
        else:
            clash = F.col("real").isNotNull() | (F.col("value") != F.col("first"))
        again = judged.where(clash).select("kind", "value", F.lit("").alias("drawn"), F.lit(attempt + 1).alias("attempt"))
        left = again.mapInPandas(lambda frames: _redraw(key, frames), shape).checkpoint()
        if left.isEmpty():
            empty = values.where("false").select("kind", "value", F.lit(0).alias("attempt"))
            return empty if settled is None else settled.select("kind", "value", "attempt")
        attempt += 1


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """All documents with personal data replaced in ``text``, and ``replaced``, the number of replacements.

    ``documents`` needs ``doc_id`` (unique, not null) and ``text``; other
    columns stay, one named ``replaced`` is set anew.  A value has one surrogate
    in all documents, and different values have different ones.
    Texts without personal data, null and empty texts stay as they are.
    """
    ship_package(documents.sparkSession)
    secret = key.encode()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    listed = written(
        texts.mapInArrow(lambda b: _listed(secret, b), "doc_id long, kind string, value string, drawn string"), "personal"
    )
    redrawn = redrawn_values(listed.select("kind", "value", "drawn").distinct().checkpoint(), secret).checkpoint()
    rest = [c for c in documents.columns if c not in ("doc_id", "text", "replaced")]
    held = documents.select("doc_id", "text", F.struct(*rest).alias("rest")) if rest else documents.select("doc_id", "text")
    if redrawn.isEmpty():
        held = held.withColumn("redrawn", F.lit(None).cast("map<string,int>"))
    else:
        per_text = (
            listed.join(redrawn, ["kind", "value"])
            .select("doc_id", F.concat_ws(" ", "kind", "value").alias("name"), "attempt")
            .distinct()
            .groupBy("doc_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("name", "attempt"))).alias("redrawn"))
        )
        held = held.join(per_text, "doc_id", "left")
    return _rewritten(held, secret, rest, documents.columns)


def _rewritten(held: DataFrame, key: bytes, rest: list[str], columns: list[str]) -> DataFrame:
    """Run the replacement over the texts, carrying the other columns along."""
    kept = held.schema["rest"].dataType.simpleString() if rest else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(iter([batch]), "text"):
                for done in _replaced(key, iter([piece])):
                    if rest:
                        done = done.append_column("rest", piece.column("rest"))
                    yield done

    shape = "doc_id long, text string, replaced long" + (f", rest {kept}" if rest else "")
    done = held.mapInArrow(run, shape)
    names = [F.col(f"rest.`{c}`").alias(c) if c in rest else F.col(c) for c in columns if c != "replaced"]
    return done.select(*names, "replaced")


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents with surrogates for personal data.

    The key is read from ``spark.headline.surrogates.key``; without it a fixed
    one is used, which keeps runs comparable but is no secret.
    """
    configure(spark)
    key = spark.conf.get("spark.headline.surrogates.key", "not-a-secret")
    return replace_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)
