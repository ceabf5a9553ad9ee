"""Replacement of personal data by consistent surrogates.

Emails, network addresses, numbers (cards, phones, accounts) and titled
names are found in each text. Every distinct entity gets a surrogate derived
from a secret key: same kind, format, script and, for names, gender. Spark
checks the surrogates against each other and against all original entities
and draws anew for those that collide. So two entities never share a
surrogate and none becomes a real one.

The names in a text are first resolved to people: 'Mrs Anna Keller', 'Dr A.
Keller' and a later 'Keller' without title are one, and all get their words
from that person's surrogate. A name is found if somewhere in its text a title
or a phrase such as 'my name is' precedes it, or an email address follows it.

Dates, times and Unix times are no personal data and stay.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import sys
import unicodedata
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ontrack.llm.storage import free_names, written
from ontrack.llm.words import each_text, released

# Titles that come before a name, by the gender they tell.
MALE = ("Mr", "Mister", "Herr", "Monsieur", "Señor", "Sr", "Don")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Doña")
NEUTRAL = ("Dr", "Prof")
# Given names for surrogates, by script and gender.
GIVEN = {
    ("latin", "m"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Paul"),
    ("latin", "f"): ("Ada", "Bianca", "Clara", "Diana", "Emma", "Flora", "Helena", "Julia", "Laura", "Maria", "Nina", "Sofia"),
    ("latin", "n"): ("Alex", "Andrea", "Charlie", "Kim", "Nicola", "Robin", "Sam", "Toni"),
    ("cyrillic", "m"): ("Антон", "Борис", "Виктор", "Иван", "Олег", "Павел"),
    ("cyrillic", "f"): ("Анна", "Вера", "Елена", "Ирина", "Нина", "Ольга"),
    ("cyrillic", "n"): ("Саша", "Женя", "Валя"),
    ("greek", "m"): ("Γιάννης", "Κώστας", "Νίκος", "Πέτρος"),
    ("greek", "f"): ("Άννα", "Ελένη", "Μαρία", "Σοφία"),
    ("greek", "n"): ("Άλεξ", "Χρύσα"),
}
# Syllables that family names are made of, by script.
SYLLABLES = {
    "latin": ("bar", "ben", "dal", "den", "for", "gar", "hol", "kel", "lan", "mar", "nor", "ros", "sel", "tan", "ver", "wil"),
    "cyrillic": ("бар", "вер", "гор", "дан", "кор", "лан", "мар", "нов", "рос", "сел", "тан", "вол"),
    "greek": ("βαρ", "γαλ", "δεν", "καρ", "λαν", "μαρ", "νικ", "παν", "ροσ", "σελ", "ταν", "φορ"),
    "cjk": ("安", "文", "华", "林", "明", "平", "山", "石", "田", "天", "西", "新", "云", "中", "木", "江"),
    "hangul": ("가", "나", "다", "라", "미", "민", "서", "수", "영", "우", "정", "진", "하", "호"),
    "arabic": ("بار", "دال", "سال", "كار", "لان", "مار", "نور", "رام", "تان", "فار", "هان", "زين"),
    "hebrew": ("בר", "גל", "דן", "לב", "מר", "נור", "רז", "של", "טל", "אור", "חן", "עד"),
    "devanagari": ("कर", "गन", "तर", "दल", "नव", "पल", "मन", "रज", "लव", "वन", "सर", "हर"),
}
_GENDER = {t: g for g, titles in (("m", MALE), ("f", FEMALE), ("n", NEUTRAL)) for t in titles}
# Vowel signs and accents that are characters of their own belong to the letters before them.
_MARKS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("Mn", "Mc"))
_LETTERS = rf"[^\W\d_](?:[^\W\d_]|[{_MARKS}])*"
# Initials, a Chinese or Japanese name, which no space ends, or letters joined by hyphens and apostrophes.
_NAME_WORD = rf"(?:(?:[^\W\d_]\.-?)+(?!\w)|[\u4e00-\u9fff]{{2,4}}|{_LETTERS}(?:['’-](?![sS]\b){_LETTERS})*)"
# Words within family names that have no capital.
PARTICLES = frozenset("al bin da de del della den der di dos du el ibn la le ten ter van von zu".split())
# Words in capitals that often stand before a name and belong to none.
OPENERS = frozenset((
    "A After All Also Although And As At Because Before Both But By Did Does For From Had Has He Her His How However I If In Is It "
    "Later Meanwhile My No Not Now Of On Or Our President She Since So That The Their Then There They This Though To Today Was We "
    "What When Where While Who Why Will With Yes Yesterday You Your").split())
EMAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
_BYTE = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
NUMBER = re.compile(
    rf"(?<![\w.])(?:(?P<ip>(?:{_BYTE}\.){{3}}{_BYTE})(?!\w|\.[0-9])"
    r"|(?P<number>\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){8,18})(?!\w))")
# Dates with a four-digit year, times of day, and both written as one number.
_DAY, _MONTH, _YEAR = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:0?[1-9]|1[0-2])", "(?:19|20)[0-9]{2}"
_TIME = r"(?:[01]?[0-9]|2[0-4])(?::[0-5][0-9]){1,2}(?:[.,][0-9]+)?"
WHEN = re.compile(
    rf"(?<![\w.+-])(?:(?:{_YEAR}([-./]){_MONTH}\1{_DAY}|{_DAY}([-./]){_MONTH}\2{_YEAR}|{_MONTH}([-./]){_DAY}\3{_YEAR})"
    rf"(?:[T_ ]{_TIME})?|{_TIME}|{_YEAR}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])[T_ ]?(?:[01][0-9]|2[0-4])[0-5][0-9](?:[0-5][0-9])?)"
    r"(?![0-9]|[.-][0-9])")
# Seconds, milli- or microseconds since 1970. No area code and no card number begins with 1.
UNIX_TIME = re.compile("1[0-9]{9}(?:[0-9]{3}){0,2}")
# Phone numbers too short for the pattern above: by their form, or after a word that announces one.
_SHORT = r"[0-9](?:[ ().-]{0,2}[0-9])"
PHONE = re.compile(
    rf"(?<![\w.+(-])(?![0-9]{{1,2}}[.-][0-9]{{1,2}}[.-][0-9])(?P<number>[0-9]{{3}}-[0-9]{{4}}|(?:\+\(?|\(){_SHORT}{{5,7}}"
    rf"|0[0-9]{{1,4}}[ -]{_SHORT}{{2,5}})(?![\w-])")
CALLED = re.compile(
    r"\b(?:[Tt]el|TEL|[Tt]elephone|[Tt]elefon|[Pp]hone|PHONE|[Cc]all|[Cc]alled|[Ff]ax|FAX|[Mm]obile|[Cc]ell)\b"
    rf"[.:]{{0,2}}[ ]{{0,2}}(?P<number>\+?\(?{_SHORT}{{5,18}})(?![\w-])")
IBAN = re.compile(
    r"\b[A-Z]{2}[0-9]{2}[ ]?[A-Z0-9]{4}(?:[ ]?(?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}(?:[ ]?[0-9][A-Z0-9]{0,2})?\b")
IPV6 = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:]|\.[0-9])")
NAME = re.compile(
    r"\b(?P<title>" + "|".join(_GENDER) + r")(?:\.\s{0,2}|\s{1,2})(?=(?P<name>" + _NAME_WORD + r"(?:[ ]" + _NAME_WORD + r"){0,4}))")
# Two or three words in capitals after a phrase that introduces a person, or before that person's address.
_CAPITAL = rf"(?![a-z]){_LETTERS}(?:['’-]{_LETTERS})*"
_FULL_NAME = rf"(?P<name>{_CAPITAL}(?:[ ](?:[^\W\d_a-z]\.|{_CAPITAL})){{1,2}})(?!\w)"
INTRODUCTIONS = ("name is ", "Name: ", "name: ", "signed by ", "Signed by ", "Sincerely,", "sincerely,", "egards,")
INTRODUCED = re.compile(rf"(?:{'|'.join(INTRODUCTIONS)})\s{{0,2}}{_FULL_NAME}")
ADDRESSED = re.compile(rf"\b{_FULL_NAME}[ ]?[<(](?=[\w.+-]+@[\w-])")
# An initial with its full stop, or a whole word of a name.
NAME_PART = re.compile(r"[^\W\d_]\.|[^\s.-][^\s.]*")
DIGIT = re.compile("[0-9]")
NAME_SIGNS = (*(title + end for title in _GENDER for end in " .\n\t\xa0"), *INTRODUCTIONS)
SPANS_TYPE = "array<struct<start: int, end: int, kind: string, entity: string>>"
SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("entity", pa.string())]))


def _script(name: str) -> str:
    script = unicodedata.name(name[0], "").split(" ")[0].lower()
    return script if script in SYLLABLES else "latin"


def _name_words(name: str) -> list[str]:
    """The words of a name at the start of a text: at most three besides particles."""
    words, ends = name.split(" "), 0
    for i, word in enumerate(words):
        if word in _GENDER or word[0].islower() and word not in PARTICLES:
            break
        # Scripts without capitals do not show where a name ends; two words are taken.
        if sum(w not in PARTICLES for w in words[:i]) == (3 if word[0].isupper() or word in PARTICLES else 2):
            break
        if word not in PARTICLES:
            ends = i + 1
    return words[:ends]


def _parts(name: str) -> list[str]:
    """The words of a name that tell people apart, in lower case; initials keep a full stop."""
    return [w.casefold() for w in NAME_PART.findall(name) if w not in PARTICLES]


def _fits(parts: list[str], person: list[str]) -> bool:
    """Whether a name can be a shorter form of a person's: same family name, no other given name."""
    given = person[:-1]
    return parts[-1] == person[-1] and (not given or all(
        any(g == p or (p[-1] == "." or g[-1] == ".") and g[0] == p[0] for g in given) for p in parts[:-1]))


def _given_names(text: str, titled: list[tuple]) -> list[tuple[int, int, str, list[str]]]:
    """Further mentions of the family names in ``titled`` that a given name precedes, as in 'Mr Baker met Tom Baker'."""
    families = {text[start:end].split(" ")[-1] for start, end, *_ in titled}
    families = sorted((f for f in families if f[0].isupper() and len(f) > 1 and f[-1] != "."), key=lambda f: (-len(f), f))
    if not families:
        return []
    found = []
    for m in re.finditer(rf"(?<![\w@.'’-]){_CAPITAL}(?:[ ][^\W\d_a-z]\.)?[ ](?:{'|'.join(map(re.escape, families))})(?![\w'’-])", text):
        first = m[0].split(" ")[0]
        known = first in _GENDER or first in OPENERS or not first[0].isupper()
        if not known and all(m.end() <= start or end <= m.start() for start, end, *_ in titled):
            found.append((*m.span(), "n", _parts(m[0])))
    return found


def _people(text: str) -> list[tuple[int, int, str, str]]:
    """Mentions of people whom the text names with a title, an introduction or an address, each with the whole person."""
    titled = []
    for m in NAME.finditer(text):
        if words := _name_words(m["name"]):
            name = " ".join(words)
            titled.append((m.start("name"), m.start("name") + len(name), _GENDER[m["title"]], _parts(name)))
    known = {start for start, *_ in titled}
    for pattern in (INTRODUCED, ADDRESSED):
        for m in pattern.finditer(text):
            words = m["name"].split(" ")
            # A title within the match means that the name was found above.
            if m.start("name") not in known and words[0][0].isupper() and not _GENDER.keys() & {w.rstrip(".") for w in words}:
                known.add(m.start("name"))
                titled.append((*m.span("name"), "n", _parts(m["name"])))
    titled += _given_names(text, titled)
    # The fullest names come first, so that shorter ones find their person.
    people, whose = [], {}
    for start, end, gender, parts in sorted(titled, key=lambda t: (-sum(2 - (p[-1] == ".") for p in t[3]), t[2] == "n", t[0])):
        fitting = [p for p in people if _fits(parts, p["parts"]) and (gender == "n" or p["gender"] in (gender, "n"))]
        # Of several people the one named last before this place is meant.
        person = max(fitting, key=lambda p: max((at for at in p["at"] if at < start), default=-1), default=None)
        if person is None:
            people.append(person := {"parts": parts, "gender": gender, "at": []})
        elif gender != "n":
            person["gender"] = gender
        person["at"].append(start)
        whose[start, end] = person
    # Other places with a word of these names, in the same or another casing.
    words = {w for start, end in whose for w in re.findall(r"[^\s.]{2,}", text[start:end]) if w not in PARTICLES}
    if words:
        forms = sorted({f for w in words for f in (w, w.upper(), w.title())}, key=lambda f: (-len(f), f))
        word = "(?:" + "|".join(map(re.escape, forms)) + ")"
        # 'Mr J. Smith' can be written out as 'John Smith'.
        initials = "".join({part[0].upper() for p in people for part in p["parts"] if part[-1] == "."})
        given = f"(?:[{initials}]{_LETTERS}[ ])?" if initials else ""
        later = re.compile(rf"(?<![\w@.'’-])(?:[^\W\d_a-z]\.[ ]?)*{given}{word}(?:[ ](?:[^\W\d_a-z]\.[ ])?{word})*(?!\w|[\w.+-]*@)")
        taken = sorted(whose)
        for m in later.finditer(text):
            if any(start < m.end() and m.start() < end for start, end in taken):
                continue
            parts = _parts(m[0])
            fitting = ([p for p in people if _fits(parts, p["parts"])]
                       or [p for p in people if set(parts) & set(p["parts"])])
            if fitting:
                whose[m.span()] = max(fitting, key=lambda p: max((at for at in p["at"] if at < m.start()), default=-1))
    return [(*span, f"name-{_script(p['parts'][-1])}-{p['gender']}-{len(p['parts'])}", " ".join(p["parts"]))
            for span, p in whose.items()]


def _ipv6(m: re.Match) -> tuple[int, int, str, str] | None:
    """An address in its one short form; times and qualified names as in a::b are none."""
    try:
        return (*m.span(), "ipv6", str(ipaddress.IPv6Address(m[0]))) if DIGIT.search(m[0]) else None
    except ValueError:
        return None


def find_entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """Personal data in a text: start, end (exclusive), kind and normalised entity.

    Each pattern runs only on texts with a character or title it needs.
    """
    found = []
    if not text:
        return found
    if "@" in text:
        found += [(*m.span(), "email", m[0].lower()) for m in EMAIL.finditer(text)]
    if DIGIT.search(text):
        dateless = WHEN.sub(lambda m: "|" * len(m[0]), text)
        found += [(*m.span(), m.lastgroup, re.sub("[^0-9.]" if m["ip"] else "[^0-9]", "", m[0]))
                  for m in NUMBER.finditer(dateless) if not UNIX_TIME.fullmatch(m[0])]
        found += [(*m.span("number"), "number", re.sub("[^0-9]", "", m["number"]))
                  for pattern in (PHONE, CALLED) for m in pattern.finditer(dateless)]
        found += [(*m.span(), "iban", m[0].replace(" ", "")) for m in IBAN.finditer(text)]
    if text.count(":") > 1:
        found += filter(None, map(_ipv6, IPV6.finditer(text)))
    if "@" in text or any(sign in text for sign in NAME_SIGNS):
        found += _people(text)
    found.sort(key=lambda entity: (entity[0], -entity[1]))
    apart, last = [], 0
    for entity in found:
        if entity[0] >= last:
            apart.append(entity)
            last = entity[1]
    return apart


class _Draws:
    """Reproducible choices from a key, a value and the number of the attempt."""

    def __init__(self, key: bytes, *about: object):
        seed = hashlib.blake2b(repr(about).encode("utf-8", "surrogatepass"), key=key, digest_size=64).digest()
        self.state = int.from_bytes(seed, "big")
        self.seed, self.key = seed, key

    def below(self, limit: int) -> int:
        if self.state < 1 << 64:
            self.seed = hashlib.blake2b(self.seed, key=self.key, digest_size=64).digest()
            self.state = int.from_bytes(self.seed, "big")
        self.state, value = divmod(self.state, limit)
        return value

    def like(self, text: str) -> str:
        """Letters for letters and digits for digits; all else stays."""
        swap = {True: "0123456789", False: "abcdefghijklmnopqrstuvwxyz"}
        return "".join(swap[c.isdigit()][self.below(10 if c.isdigit() else 26)] if c.isalnum() else c for c in text)


def _luhn(digits: str) -> int:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def _iban_rest(iban: str) -> int:
    """The remainder of an account number: 1 if its check digits are valid."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def surrogate(key: bytes, kind: str, entity: str, attempt: int) -> str:
    """A replacement of the same kind and format as a normalised entity."""
    draws = _Draws(key, kind, entity, attempt)
    if kind == "number":
        digits = str(1 + draws.below(9)) + "".join(str(draws.below(10)) for _ in entity[1:])
        # Short numbers can run out; later attempts are longer.
        digits += "".join(str(draws.below(10)) for _ in range(attempt // 8))
        # Numbers with a valid check digit, such as cards, keep one.
        return digits[:-1] + str((10 - _luhn(digits[:-1] + "0")) % 10) if _luhn(entity) == 0 else digits
    if kind == "ip":
        return ".".join(str(1 + draws.below(254)) for _ in range(4))
    if kind == "ipv6":
        return str(ipaddress.IPv6Address(":".join(f"{1 + draws.below(65535):x}" for _ in range(8))))
    if kind == "iban":
        account = draws.like(entity[4:]).upper()
        valid = 98 - _iban_rest(f"{entity[:2]}00{account}")
        return f"{entity[:2]}{valid if _iban_rest(entity) == 1 else draws.below(100):02}{account}"
    if kind == "email":
        local, _, domain = entity.partition("@")
        host, _, top = domain.rpartition(".")
        # One domain stays one domain, whoever the address belongs to.
        return f"{draws.like(local)}@{_Draws(key, 'domain', host).like(host)}.{top}"
    _, script, gender, words = kind.split("-")
    given = [name for name in GIVEN.get((script, gender), ()) if name.casefold() not in entity.split(" ")]
    syllables = SYLLABLES[script]
    family = ["".join(syllables[draws.below(len(syllables))] for _ in range(3 + attempt // 4)) for _ in range(int(words))]
    if int(words) > 1 and given:
        family[0] = given[draws.below(len(given))]
    return " ".join(family).casefold()


def written_like(value: str, kind: str, mention: str, entity: str) -> str:
    """A surrogate in the punctuation and casing of the mention it replaces.

    Of a person's surrogate it takes the words that stand for those of the
    mention; ``entity`` is the person's whole name.
    """
    if kind in ("number", "iban"):
        signs = iter(value)
        return "".join(next(signs) if c.isalnum() else c for c in mention) + "".join(signs)
    if kind.startswith("name"):
        new, old = value.split(" "), entity.split(" ")

        def word(m: re.Match) -> str:
            if m[0] in PARTICLES:
                return m[0]
            part = m[0].casefold()
            at = next((i for i, o in enumerate(old) if o == part), None)
            if at is None:
                at = next((i for i, o in enumerate(old) if o[0] == part[0]), len(new) - 1)
            if part[-1] == ".":
                return new[at][0].upper() + "."
            return new[at].upper() if len(part) > 1 and m[0].isupper() else new[at].title()
        return NAME_PART.sub(word, mention)
    return value.upper() if mention.isupper() else value


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """A distinct surrogate for each distinct (kind, entity), unlike any entity.

    Entities whose surrogate is taken draw again until none is left.
    """
    def drawn(attempt: int):
        @F.pandas_udf("string")
        def draw(kinds: pd.Series, names: pd.Series) -> pd.Series:
            return pd.Series([surrogate(key, k, e, attempt) for k, e in zip(kinds, names)], dtype=object)
        return draw("kind", "entity")

    waiting = entities = written(entities.select("kind", "entity").distinct(), "entities")
    taken = entities.select(F.col("entity").alias("surrogate")).distinct()
    done, attempt = None, 0
    while True:
        first = F.row_number().over(W.partitionBy("surrogate").orderBy("kind", "entity"))
        free = waiting.withColumn("surrogate", drawn(attempt)).join(taken, "surrogate", "left_anti")
        won = written(free.withColumn("n", first).where("n = 1").select("kind", "entity", "surrogate"), "surrogates")
        done = won if done is None else done.unionByName(won)
        waiting = written(waiting.join(won, ["kind", "entity"], "left_anti"), "entities")
        if waiting.isEmpty():
            return done
        taken, attempt = taken.unionByName(won.select("surrogate")), attempt + 1


def replace_private_data(docs: DataFrame, key: bytes, count_column: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by surrogates.

    All columns and rows stay, repeated ones too; ``count_column`` names one
    to add with the number of replacements. Null and empty texts stay as they
    are. Only the few texts with personal data are shuffled. An empty table
    gives an empty one.
    """
    row, spans, names = free_names(docs, "row_number", "spans", "surrogates")
    columns = docs.columns

    @F.arrow_udf(SPANS_TYPE)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in released(batches):
            yield pa.array(map(find_entities, each_text(texts)), SPANS_ARROW_TYPE)

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, marks: pd.Series, chosen: pd.Series) -> pd.Series:
        out = []
        for text, places, pairs in zip(texts, marks, chosen):
            values = {(p["kind"], p["entity"]): p["surrogate"] for p in pairs}
            pieces, last = [], 0
            for p in places:
                value = values[p["kind"], p["entity"]]
                pieces += [text[last:p["start"]], written_like(value, p["kind"], text[p["start"]:p["end"]], p["entity"])]
                last = p["end"]
            out.append("".join(pieces) + text[last:])
        return pd.Series(out, dtype=object)

    marked = docs.withColumn(spans, found("text"))
    private = written(marked.where(F.size(spans) > 0).withColumn(row, F.monotonically_increasing_id()), "private-texts")
    mentions = private.select(row, F.explode(spans).alias("m")).select(row, "m.kind", "m.entity").distinct()
    chosen = (mentions.join(assign_surrogates(mentions, key), ["kind", "entity"])
              .groupBy(row).agg(F.collect_list(F.struct("kind", "entity", "surrogate")).alias(names)))
    changed = private.join(chosen, row).withColumn("text", replaced("text", spans, names))
    counts = [F.size(spans).cast("long").alias(count_column)] if count_column else []
    return changed.select(*columns, *counts).unionByName(marked.where(F.size(spans) == 0).select(*columns, *counts))


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: bytes = b"ontrack") -> DataFrame:
    """All documents with personal data replaced: doc_id, text, n_replaced.

    Pass a secret ``key`` of up to 64 bytes where surrogates must not be
    reproducible by others.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return replace_private_data(docs, key, count_column="n_replaced")
