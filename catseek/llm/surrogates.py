"""Replacing personal data and secrets by keyed surrogates of the same kind and format.

Everything is column expressions.  A surrogate is a keyed permutation of all
values of its format, so equal values get equal surrogates in every document,
different values keep different ones, and no table of replacements has to be
joined or kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catseek.llm.text import read_documents
from catseek.session import reliable_checkpoint

#: Given names by script and gender; a listed name becomes another of its list.
GIVEN_NAMES = (
    ("Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Lucia", "Maria", "Mary", "Nina", "Paula", "Sofia"),
    ("Adam", "Carlos", "David", "Hans", "James", "John", "Louis", "Mark", "Paul", "Peter", "Robert", "Thomas"),
    ("Анна", "Вера", "Елена", "Ирина", "Мария", "Ольга"),
    ("Антон", "Иван", "Михаил", "Олег", "Павел", "Юрий"),
)
#: Letters that may stand for each other: vowels and consonants of each script, accented letters, digits.
ALPHABETS = (
    "0123456789",
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "áàâäéèêëíîïóôöúùûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
    "ãåæąęěőøõűů",
    "çćčďđğłñńňřśşšťźżž",
)
#: Those of secrets, in which hexadecimal values stay so and others stay others.
SECRET_ALPHABETS = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", *ALPHABETS[3:])
#: Any letter or digit that a surrogate changes.
CHANGED = f"[{''.join(ALPHABETS)}{''.join(ALPHABETS[1:]).upper()}]"
#: Titles that announce a person's name.  Without one, a name is found after a listed given name.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora")
_TITLE = rf"(?:(?:{'|'.join(TITLES)})\b\.? )++"
_GIVEN = rf"(?<!\p{{L}})(?:{'|'.join(name for names in GIVEN_NAMES for name in names)})"
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{L}+(?:-\p{Lu}\p{L}+)*+"
#: First digits of card numbers and how many digits the numbers have: Visa, American Express, Mastercard,
#: Diners Club, JCB, Mir, RuPay, Troy, and Maestro with Discover and UnionPay.
CARD_ISSUERS = (
    ("4", (13, 16, 19)),
    ("3[47]", (15,)),
    (r"5[1-5]|222[1-9]|22[3-9]|2[3-6]|27[01]|2720", (16,)),
    ("30[0-5]|3[689]", range(14, 20)),
    ("352[89]|35[3-8]", range(16, 20)),
    ("220[0-4]", range(16, 20)),
    ("8[12]|9792", (16,)),
    ("5[06-9]|6", range(12, 20)),
)
#: How card numbers are written in groups, by their length; all may be written without.
CARD_GROUPS = {13: (4, 3, 3, 3), 14: (4, 6, 4), 15: (4, 6, 5), 16: (4, 4, 4, 4)} | {n: (4, 4, 4, 4, n - 16) for n in (17, 18, 19)}
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_ASSIGNED = r"""(?i:password|passwd|pwd|secret|token|api_key|apikey)[\"']?[ ]{0,2}[=:][ ]{0,2}[\"']?"""


def _cards(length: int) -> str:
    """Pattern of all card numbers with ``length`` digits, valid or not."""
    groups = CARD_GROUPS.get(length, (length,))
    forms = {separator.join(rf"\d{{{n}}}" for n in groups): None for separator in ("", " ", "-")}
    issuers = "|".join(first for first, lengths in CARD_ISSUERS if length in lengths)
    return rf"(?={issuers})(?:{'|'.join(forms)})(?![\w-])"


#: Longest first, as a longer number may begin like a shorter one.
CARDS = tuple(_cards(length) for length in range(19, 11, -1))


@dataclass(frozen=True)
class Kind:
    """What a kind of private value looks like, and which part at its start or end is kept."""

    name: str
    pattern: str
    kept_start: str = ""
    kept_end: str = ""


#: In the order in which they are tried.
KINDS = (
    Kind("email", r"[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", kept_end=r"\.[A-Za-z]+"),
    Kind("cloud key", r"A[KS]IA[0-9A-Z]{16}(?!\w)", kept_start="A[KS]IA"),
    Kind("service key", r"(?:sk|pk|ghp|gho|xox[abp])[_-][A-Za-z0-9_-]{16,}", kept_start="[a-z]+[_-]"),
    Kind("secret", rf"{_ASSIGNED}(?=[^\s\"'=:,;]*{CHANGED})[^\s\"'=:,;]{{6,}}", kept_start=_ASSIGNED),
    Kind("ip", rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)"),
    Kind("card", "|".join(CARDS), kept_start="|".join(first for first, _ in CARD_ISSUERS), kept_end=r"\d"),
    Kind("social security number", r"\d{3}-\d{2}-\d{4}(?![\w-])"),
    Kind("phone", r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)", kept_start=r"\+\d{1,3}[ .-]?(?=\D?\d{3}\D)"),
    Kind("foreign phone", r"\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?!\w)", kept_start=r"\+\d{1,3}[ .(-]|\+\d\d"),
    Kind("person", rf"(?=\p{{Lu}})(?:{_TITLE}{_NAME}(?: {_NAME}){{0,2}}|{_GIVEN}(?: {_NAME}){{1,2}})", kept_start=_TITLE),
)
#: Private values start where no other word, number or address goes on, which is tested first.
_START = r"(?<![\w.%+-])"
#: Any private value but cards, which no pattern can tell from other numbers.
PRIVATE = rf"{_START}(?:{'|'.join(k.pattern for k in KINDS if k.name != 'card')})"


def card_numbers(text: Column) -> Column:
    """The numbers in a text that have an issuer, a length and a checksum of cards."""
    candidates = F.flatten(F.array(*(F.regexp_extract_all(text, F.lit(f"{_START}(?=({cards}))"), F.lit(1)) for cards in CARDS)))
    valid = F.filter(F.array_distinct(candidates), lambda x: _luhn(F.regexp_replace(x, r"\D", "")) % 10 == 0)
    return F.when(text.rlike(rf"{_START}\d{{4}}(?:[ -]?\d){{8}}"), valid).otherwise(F.array().cast("array<string>"))


def name_words(person: Column) -> Column:
    """The words of a person's name without titles."""
    return F.split(F.regexp_replace(person, f"^{_TITLE}", ""), " ")


def names_in(text: Column) -> Column:
    """Every word of the names that a text gives with a title or in full."""
    people = F.regexp_extract_all(text, F.lit(_START + KINDS[-1].pattern), F.lit(0))
    return F.array_distinct(F.flatten(F.transform(people, name_words)))


def private_pattern(text: Column) -> Column:
    """The pattern of all private values of one text.

    Beside ``PRIVATE`` it has the text's own card numbers and the words of its
    names, so that a name is also found where it stands alone.
    """

    def any_of(values: Column, before: str, after: str) -> Column:
        pattern = F.concat(F.lit(f"|{before}(?:"), F.array_join(values, "|"), F.lit(f"){after}"))
        return F.when(F.size(values) > 0, pattern).otherwise(F.lit(""))

    cards = _with(card_numbers(text), lambda x: any_of(x, _START, r"(?![\w-])"))
    names = _with(names_in(text), lambda x: any_of(x, r"(?<![\p{L}\p{N}_])", r"(?![\p{L}\p{N}_])"))
    return F.concat(F.lit(PRIVATE), cards, names)


def private_values(text: Column, pattern: Column) -> Column:
    """The private values of a text in order, given its ``private_pattern``; a null text has none.

    All but names hold a digit or one of ``@ = : _ -`` next to a letter, which is
    quicker to test than the kinds; with names, the pattern is longer than ``PRIVATE``.
    """
    possible = text.rlike("[0-9@=:]|[a-z][_-][A-Za-z0-9_-]{16}") | (F.length(pattern) > len(PRIVATE))
    return F.when(possible, F.regexp_extract_all(text, pattern, F.lit(0))).otherwise(F.array().cast("array<string>"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _number(*parts: Column) -> Column:
    """A hash of columns as a number of 60 bits."""
    return F.conv(F.substring(F.sha2(F.concat_ws("/", *parts), 256), 1, 15), 16, 10).cast("long")


def _further(c: Column, alphabets: Column, step: Callable[[Column], Column]) -> Column:
    """The letter that stands ``step(letters in it)`` places after ``c`` in its alphabet."""

    def move(letters: Column) -> Column:
        size = F.length(letters)
        return F.substring(letters, ((F.position(c, letters) - 1 + step(size)) % size + 1).cast("int"), F.lit(1))

    return F.coalesce(_with(F.get(F.filter(alphabets, lambda x: (c != "") & x.contains(c)), 0), move), c)


def _turn(part: Column, stream: Column, alphabets: Column) -> Column:
    """Move every letter of ``part`` along its alphabet, as far as the hexadecimal ``stream`` says."""

    def letter(c: Column, i: Column) -> Column:
        step = F.conv(F.substring(stream, i % 31 * 2 + 1, F.lit(2)), 16, 10).cast("int")
        return _further(c, alphabets, lambda size: step)

    return F.array_join(F.transform(F.split(part, ""), letter), "")


def _permute(value: Column, key: str, alphabets: Column) -> Column:
    """A keyed permutation of all lower-case values with the same alphabets at the same places, that changes each.

    The first letter moves by at least one place, as a hash of the others says.
    Then each round changes one half of the others by a hash of the other half and
    of the new first letter (a Feistel network).
    """
    others = F.substring(value, F.lit(2), F.length(value))
    half = (F.length(others) / 2).cast("int")
    first = _further(F.substring(value, 1, 1), alphabets, lambda size: _number(F.lit(key), others) % (size - 1) + 1)

    def turn(x: Column, n: Column) -> Column:
        stream = F.sha2(F.concat_ws("/", F.lit(key), n.cast("string"), x["first"], x["b"]), 256)
        changed = _with(stream, lambda s: _turn(x["a"], s, alphabets))
        return F.struct(x["first"].alias("first"), x["b"].alias("a"), changed.alias("b"))

    a, b = F.substring(others, F.lit(1), half), F.substring(others, half + 1, F.length(value))
    start = F.struct(first.alias("first"), a.alias("a"), b.alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(4)), start, turn, lambda x: F.concat(x["first"], x["a"], x["b"]))


def _in_format(value: Column, key: str, alphabets: Column) -> Column:
    """Permute the letters and digits of a value; case and all other characters stay where they are."""

    def bare(x: Column) -> Column:
        return F.regexp_replace(x, f"[^{CHANGED[1:]}", "")

    def restore(new: Column) -> Column:
        def place(c: Column, i: Column) -> Column:
            letter = F.substring(new, F.length(bare(F.substring(value, F.lit(1), i))) + 1, F.lit(1))
            return F.when(~c.rlike(CHANGED), c).when(c.rlike(r"\p{Lu}"), F.upper(letter)).otherwise(letter)

        return F.array_join(F.transform(F.split(value, ""), place), "")

    return _with(_permute(F.lower(bare(value)), key, alphabets), restore)


def _luhn(digits: Column) -> Column:
    """The sum of a card number's digits, every second one doubled, that decides its validity."""

    def weigh(c: Column, i: Column) -> Column:
        digit = c.cast("int")
        doubled = (F.length(digits) - i) % 2 == 0
        return F.when(doubled, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.transform(F.split(digits, ""), weigh), F.lit(0), lambda total, x: total + x)


def _card_end(value: Column, new: Column) -> Column:
    """The last digit that makes a new card number valid exactly if the original is."""
    old, begun = F.regexp_replace(value, r"\D", ""), F.regexp_replace(new, r"\D", "")
    return F.pmod(_luhn(old) - _luhn(F.concat(begun, F.lit("0"))), F.lit(10)).cast("string")


def _ip(value: Column, key: str) -> Column:
    """Another address, found as in ``_permute``: its first number always changes."""
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))

    def start(p: Column) -> Column:
        others = p[1] * 65536 + p[2] * 256 + p[3]
        first = (p[0] + 1 + _number(F.lit(key), others.cast("string")) % 255) % 256
        return F.struct(first.alias("first"), F.floor(others / 4096).alias("a"), (others % 4096).alias("b"))

    def turn(x: Column, n: Column) -> Column:
        moved = (x["a"] + _number(F.lit(key), n.cast("string"), x["first"].cast("string"), x["b"].cast("string"))) % 4096
        return F.struct(x["first"].alias("first"), x["b"].alias("a"), moved.alias("b"))

    def write(x: Column) -> Column:
        others = x["a"] * 4096 + x["b"]
        numbers = (x["first"], F.floor(others / 65536), F.floor(others / 256) % 256, others % 256)
        return F.concat_ws(".", *(n.cast("string") for n in numbers))

    return F.aggregate(F.sequence(F.lit(1), F.lit(4)), _with(part, start), turn, write)


def _given_name(word: Column, key: str) -> Column:
    """Another given name of the same script and gender, or null if ``word`` is none that is listed."""

    def rename(names: Column) -> Column:
        step = _number(F.lit(key), names[0]) % (F.size(names) - 1) + 1
        return F.get(names, ((F.array_position(names, word) - 1 + step) % F.size(names)).cast("int"))

    lists = F.array(*(F.array(*map(F.lit, names)) for names in GIVEN_NAMES))
    return _with(F.get(F.filter(lists, lambda names: F.array_contains(names, word)), 0), rename)


def kind_of(value: Column) -> Column:
    """The name of the first kind that a found value fits."""
    out = F.lit(KINDS[-1].name)
    for kind in reversed(KINDS[:-1]):
        out = F.when(value.rlike(f"^(?:{kind.pattern})$"), kind.name).otherwise(out)
    return out


def _kept(value: Column, kind: Column, patterns: dict[str, str]) -> Column:
    """The part of a value that its kind's pattern matches, or an empty string."""
    out = F.lit("")
    for name, pattern in patterns.items():
        out = F.when(kind == name, F.regexp_extract(value, pattern, 0)).otherwise(out)
    return out


def surrogate(value: Column, key: str) -> Column:
    """The surrogate of a private value, which stays in its kind.

    People's names are replaced word by word, so a surname has one surrogate
    whatever stands before it.  Listed given names keep their gender, and other
    names their last letter; where one would become a listed name, which already is
    the surrogate of another, it is permuted again.  A card's last digit is computed
    from the others.
    """
    listed = F.array(*(F.lit(name) for names in GIVEN_NAMES for name in names))

    def replace(x: Column) -> Column:
        kind, start, end = x["kind"], x["start"], x["end"]
        core = F.substring(value, F.length(start) + 1, F.length(value) - F.length(start) - F.length(end))
        person = kind == "person"
        alphabets = F.when(kind == "secret", F.array(*map(F.lit, SECRET_ALPHABETS))).otherwise(F.array(*map(F.lit, ALPHABETS)))

        def word(w: Column) -> Column:
            last = F.when(person, F.substring(w, -1, 1)).otherwise(F.lit(""))

            def permute(now: Column, n: Column) -> Column:
                other = F.concat(_in_format(F.substring(now, F.lit(1), F.length(w) - F.length(last)), key, alphabets), last)
                return F.when((n == 1) | (person & F.array_contains(listed, now)), other).otherwise(now)

            return F.coalesce(F.when(person, _given_name(w, key)), F.aggregate(F.sequence(F.lit(1), F.lit(4)), w, permute))

        new = F.array_join(F.transform(F.when(person, F.split(core, " ")).otherwise(F.array(core)), word), " ")
        return _with(F.concat(start, new), lambda n: F.concat(n, F.when(kind == "card", _card_end(value, n)).otherwise(end)))

    def parts(kind: Column) -> Column:
        start = _kept(value, kind, {k.name: f"^(?:{k.kept_start})" for k in KINDS if k.kept_start})
        end = _kept(value, kind, {k.name: f"(?:{k.kept_end})$" for k in KINDS if k.kept_end})
        return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))

    return _with(
        _with(kind_of(value), parts), lambda x: F.when(x["kind"] == "ip", _ip(value, key)).otherwise(replace(x))
    )


def key_without_clashes(found: DataFrame, secret: str, tries: int = 20) -> str:
    """A key, derived from ``secret``, that gives all private values of a corpus different surrogates.

    Names are checked word by word.  Surrogates differ from each other and from
    their values by construction, however many there are, but for one case: a name
    that a key exchanges with a listed given name would stay.  That hits about one
    key in thirty, whatever the corpus.  So the distinct values are counted by
    surrogate for one key after another until none stays or clashes.  Which key
    comes out depends only on the values and ``secret``.
    """
    values = found.select(F.explode("found").alias("value")).distinct()
    parts = F.when(kind_of(F.col("value")) == "person", name_words(F.col("value"))).otherwise(F.array("value"))
    values = values.select(F.explode(parts).alias("value")).distinct()
    tasks = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = reliable_checkpoint(values.repartition(tasks, "value"))
    found = []
    for attempt in range(tries):
        key = f"{secret}/{attempt}"
        replaced = values.select("value", surrogate(F.col("value"), key).alias("surrogate"))
        unchanged = F.max(((F.col("value") == F.col("surrogate")) & F.col("value").rlike(f"{CHANGED}.")).cast("int"))
        by_surrogate = replaced.groupBy("surrogate").agg(F.count("*").alias("values"), unchanged.alias("unchanged"))
        found.append((by_surrogate.where("values > 1 or unchanged = 1").count(), attempt, key))
        if found[-1][0] == 0:
            break
    return min(found)[2]


def replace_private_values(df: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """Replace the private values in every text by surrogates.

    Returns the input row as the struct ``row``, the new ``text`` and
    ``replaced``, the kinds of the replaced values in text order.  Texts without
    private values, null ones included, stay as they are.
    """
    old = F.col("row")[text]
    found = df.select(F.struct("*").alias("row")).withColumn("pattern", private_pattern(old))
    found = found.withColumn("found", private_values(old, F.col("pattern")))
    key = key_without_clashes(found, secret)

    def fill(part: Column, i: Column) -> Column:
        return F.concat(part, F.when(i < F.size("found"), surrogate(F.get("found", i), key)).otherwise(F.lit("")))

    new = F.array_join(F.transform(F.split(old, F.col("pattern")), fill), "")
    return found.select(
        "row", F.when(F.size("found") > 0, new).otherwise(old).alias("text"), F.transform("found", kind_of).alias("replaced")
    )


def with_surrogates(df: DataFrame, secret: str = "corpus") -> DataFrame:
    """The documents with surrogates in their texts and the columns of the input."""
    new = replace_private_values(df, secret)
    return new.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in df.columns))


def documents_with_surrogates(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a corpus with their private values replaced, and what was replaced."""
    return replace_private_values(read_documents(spark, path), "corpus").select(
        F.col("row.doc_id").alias("doc_id"), "text", F.size("replaced").alias("n_replaced"), "replaced"
    )
