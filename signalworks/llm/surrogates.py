"""Personal data and credentials in texts, replaced by surrogates of the same kind.

Found are e-mail and IP addresses, international phone numbers, payment card numbers with a
right check digit, access keys, assigned passwords and tokens, and names after a title.  A
surrogate is drawn from a keyed hash of the value, so a value has the same surrogate in every
text and nobody without the key can tell which.  It keeps the form: letters stay letters of
their case and alphabet, digits stay digits, separators stay; card numbers keep a right check
digit; a person's given name keeps the gender that the title tells.

What counts as the same value does not depend on how it is written.  Each found place is taken
apart into identities: a surname and a given name, the digits of a number, an address in lower
case, a credential without the name it is assigned to.  Surrogates are drawn for these and then
written in the form of the place, so "Mr John Smith" and a later "Mr. Smith" stay one family.

All distinct identities are checked together: where two have the same surrogate, or one equals
an identity that the texts hold, itself included, another is drawn, until all differ.  After a
few draws surrogates get longer (and IP addresses those of version 6), so a kind of value has
surrogates left even if the texts hold all of it.  Only identities drawn more than once travel
back to the texts, so texts are normally not moved at all.

Defined cases: a NULL text stays NULL; repeated rows are treated alike and all returned; an
empty table gives an empty result; an existing column ``n_replaced`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.session import write_scratch
from signalworks.sources.tables import read_table

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
IP_ADDRESS = rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\d|\.\d)"
PHONE = r"(?<![\d+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)"
CARD = r"(?<![\d.])\d(?:[ -]?\d){12,18}(?![\d.]\d|\d)"
ACCESS_KEY = r"\bA(?:KI|SI)A[A-Z0-9]{16}\b"
# Also at the end of a longer name, such as ``DB_PASSWORD`` or ``accessToken``, and of a quoted one.
ASSIGNED = r"(?i:password|passwd|secret|token|api[_-]?key)[\"']?\s{0,2}[=:]\s{0,2}[\"']?"
SECRET = ASSIGNED + r"[A-Za-z0-9_+/-]{8,}"
MALE_TITLES = r"Mr|Herr|Monsieur|Señor|Sr|г-н|Κος"
FEMALE_TITLES = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа|Κα"
PERSON = rf"(?<!\p{{L}})(?:{MALE_TITLES}|{FEMALE_TITLES})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?"
# Most places are told apart by their first character, which spares them the longer attempts.
NUMBER = rf"(?=[\d+])(?:{IP_ADDRESS}|{PHONE}|{CARD})"
ENTITY = "|".join((r"(?=[PpSsTtAa])" + SECRET, EMAIL, NUMBER, ACCESS_KEY, PERSON))

# Country codes have one to three digits, and none is the start of another.
COUNTRY_CODE = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"

ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "абвгдежзийклмнопрстуфхцчшщыэюя",
    "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЭЮЯ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
)
# Consonants, vowels, and the endings of male and female given names, by script.
NAME_PARTS = {
    r"\p{IsCyrillic}": ("бвгдзклмнпрст", "аеиоу", "н", "а"),
    r"\p{IsGreek}": ("βγδκλμνπρστφχ", "αειου", "ς", "α"),
    r"\p{IsLatin}": ("bdfgklmnprstv", "aeiou", "n", "a"),
}
PLAIN_DRAWS = 3  # after these, surrogates grow, so that no kind of value runs out of them
TRIAL_KEY = "key for trial runs"


def _number(digest: Column, i: Column | int) -> Column:
    """The ``i``-th of the 64 numbers below 256 in a hexadecimal SHA-512 digest."""
    return F.conv(F.substr(digest, F.lit(2) * i + 1, F.lit(2)), 16, 10).cast("int")


def _pick(letters: str, number: Column) -> Column:
    return F.substr(F.lit(letters), number % len(letters) + 1, F.lit(1))


def _letters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"(?s)."), 0)


def _same_form(value: Column, digest: Column) -> Column:
    """Each letter and digit replaced by another of its alphabet; hexadecimal values stay so."""
    hexadecimal = value.rlike("^(?=.*[a-f])[0-9a-f]{8,}$")

    def one(letter: Column, i: Column) -> Column:
        number = _number(digest, i % 64) + F.floor(i / 64).cast("int")
        new = F.when(hexadecimal, _pick("0123456789abcdef", number))
        for alphabet in ALPHABETS:
            new = new.when(F.instr(F.lit(alphabet), letter) > 0, _pick(alphabet, number))
        # Letters of no listed alphabet, such as those with accents, become plain ones.
        return new.when(letter.rlike(r"\p{Lu}"), _pick(ALPHABETS[2], number)).when(letter.rlike(r"\p{L}"), _pick(ALPHABETS[1], number)).otherwise(letter)

    return F.array_join(F.transform(_letters(value), one), "")


def _luhn_sum(digits: Column) -> Column:
    """Sum of a card number's digits, every second from the right doubled."""
    doubled = F.transform(_letters(F.reverse(digits)), lambda d, i: F.when(i % 2 == 1, d.cast("int") * 2).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.floor(d / 10).cast("int") + d % 10)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _card(value: Column, digest: Column) -> Column:
    new = F.concat(F.substring(value, 1, 1), _same_form(F.substr(value, F.lit(2), F.length(value) - 2), digest))
    return F.concat(new, ((10 - _luhn_sum(F.concat(_digits(new), F.lit("0"))) % 10) % 10).cast("string"))


def _name(value: Column, digest: Column, draw: Column) -> Column:
    """A new surname, or a given name of the same gender, in the script of ``value``; further draws are longer."""
    surname, female = value.startswith("surname "), value.startswith("woman ")

    def named(consonants: str, vowels: str, male_end: str, female_end: str) -> Column:
        places = F.sequence(F.lit(1), F.least(F.when(surname, 4).otherwise(2) + draw, F.lit(16)))
        syllables = F.array_join(F.transform(places, lambda i: F.concat(_pick(consonants, _number(digest, i)), _pick(vowels, _number(digest, i + 20)))), "")
        given_end = F.concat(_pick(consonants, _number(digest, 63)), F.when(female, female_end).otherwise(vowels[0] + male_end))
        return F.initcap(F.concat(syllables, F.when(surname, "").otherwise(given_end)))

    new = F.when(F.lit(False), value)
    for script, parts in NAME_PARTS.items():
        new = new.when(value.rlike(rf" {script}"), named(*parts))
    return new.otherwise(named(*NAME_PARTS[r"\p{IsLatin}"]))


def _assignment(place: Column) -> Column:
    """What stands before an assigned credential; empty for all other places."""
    return F.regexp_extract(place, f"^({ASSIGNED})", 1)


def identities(place: Column) -> Column:
    """Whom or what a found place names, as an array of ``kind value``, the same for every way to write it."""
    prefix = _assignment(place)
    names = F.split(place, " ")
    gender = F.when(place.rlike(rf"^(?:{FEMALE_TITLES})\b"), "woman ").otherwise("man ")
    surname = F.concat(F.lit("surname "), F.element_at(names, -1))
    return (
        F.when(prefix != "", F.array(F.concat(F.lit("secret "), F.substr(place, F.length(prefix) + 1, F.length(place)))))
        .when(F.instr(place, "@") > 0, F.array(F.concat(F.lit("mail "), F.lower(place))))
        .when(place.rlike(f"^{IP_ADDRESS}$"), F.array(F.concat(F.lit("ip "), place)))
        .when(place.startswith("+"), F.array(F.concat(F.lit("phone +"), _digits(place))))
        .when(place.rlike(r"^\d"), F.array(F.concat(F.lit("card "), _digits(place))))
        .when(place.rlike(f"^{ACCESS_KEY}$"), F.array(F.concat(F.lit("secret "), place)))
        .when(F.size(names) > 2, F.array(surname, F.concat(gender, names[1])))
        .otherwise(F.array(surname))
    )


def surrogate(identity: Column, key: str, draw: Column) -> Column:
    """The identity that stands for another at its ``draw``-th draw; a number that is no card stays."""
    seed = F.concat_ws("|", F.lit(key), identity, draw.cast("string"))
    # As the element of an array, the digest is made once and not for every letter.
    return F.transform(F.array(F.sha2(seed, 512)), lambda digest: _drawn(identity, digest, draw))[0]


def _longer(value: Column, draw: Column, letter: str) -> Column:
    """A value with one more letter for each draw after the first few."""
    return F.concat(value, F.repeat(F.lit(letter), F.greatest(F.lit(0), draw - PLAIN_DRAWS)))


def _no_card(identity: Column) -> Column:
    """Whether a long number has no right check digit and so is no card number."""
    return F.when(identity.startswith("card "), _luhn_sum(F.substr(identity, F.lit(6), F.length(identity))) % 10 != 0).otherwise(False)


def _drawn(identity: Column, digest: Column, draw: Column) -> Column:
    kind = F.substring_index(identity, " ", 1)
    value = F.substr(identity, F.length(kind) + 2, F.length(identity))
    at = F.instr(value, "@")
    domain = F.substr(value, at + 1, F.length(value))
    ending = F.regexp_extract(domain, r"\.(com|net|org)$", 1)
    host = F.concat(F.lit("@"), _same_form(F.regexp_extract(domain, r"^([^.]+)", 1), F.reverse(digest)), F.lit(".example."), F.when(ending == "", "org").otherwise(ending))
    octets = [(_number(digest, i) % (254 if i else 223) + 1).cast("string") for i in range(4)]
    code = F.regexp_extract(value, f"^({COUNTRY_CODE})", 1)
    new = (
        F.when((kind == "secret") & value.rlike(f"^{ACCESS_KEY}$"), F.concat(F.substring(value, 1, 4), _same_form(F.substring(value, 5, 16), digest)))
        .when(kind == "secret", _same_form(_longer(value, draw, "0"), digest))
        .when(kind == "mail", F.concat(_same_form(_longer(F.substr(value, F.lit(1), at - 1), draw, "a"), digest), host))
        .when((kind == "ip") & (draw > PLAIN_DRAWS), F.concat(F.lit("2001:db8:"), F.regexp_replace(F.substring(digest, 1, 24), r"(.{4})(?=.)", "$1:")))
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "phone", F.concat(code, _same_form(_longer(F.substr(value, F.length(code) + 1, F.length(value)), draw, "0"), digest)))
        .when(kind == "card", F.when(_no_card(identity), value).otherwise(_card(_longer(value, draw, "0"), digest)))
        .otherwise(_name(identity, digest, draw))
    )
    return F.concat(kind, F.lit(" "), new)


def written_like(place: Column, new: Column) -> Column:
    """The new identities of a place in its own form: assignment, title, separators and capitals stay."""
    value = F.regexp_replace(new[0], r"^\S+ ", "")
    prefix = _assignment(place)
    # The address up to its first dot after the @ is as long as before.
    capitals = F.transform(_letters(F.regexp_extract(place, r"^[^@]*@[^.]+", 0)), lambda x: x.rlike(r"\p{Lu}"))
    mail = F.array_join(F.zip_with(_letters(value), capitals, lambda x, capital: F.when(capital, F.upper(x)).otherwise(x)), "")
    gaps = F.split(place, r"\d", -1)
    digits = F.array_join(F.zip_with(gaps, _letters(_digits(value)), lambda gap, digit: F.concat(F.coalesce(gap, F.lit("")), F.coalesce(digit, F.lit("")))), "")
    given = F.when(F.size(new) > 1, F.concat(F.regexp_replace(new[1], r"^\S+ ", ""), F.lit(" "))).otherwise("")
    return (
        F.when(prefix != "", F.concat(prefix, value))
        .when(F.instr(place, "@") > 0, F.when(place.rlike(r"\p{Lu}"), mail).otherwise(value))
        .when(new[0].startswith("phone ") | new[0].startswith("card "), digits)
        .when(new[0].startswith("surname "), F.concat(F.regexp_extract(place, r"^(\S+ )", 1), given, value))
        .otherwise(value)
    )


def redrawn_values(values: DataFrame, key: str) -> DataFrame:
    """``(value, draw)`` for the distinct ``values(value)`` whose first surrogate was not free."""
    drawn = values.filter(~_no_card(F.col("value"))).select("value", F.lit(0).alias("draw"), surrogate(F.col("value"), key, F.lit(0)).alias("new"))
    drawn = write_scratch(drawn, "surrogates")
    while True:
        # A surrogate that several values share stays with the least drawn and smallest of them.
        owners = drawn.groupBy("new").agg(F.min(F.struct("draw", "value")).alias("owner"), F.count(F.lit(1)).alias("n"))
        shared = owners.filter("n > 1").join(drawn, "new").filter("value != owner.value").select("value")
        real = drawn.join(values.select(F.col("value").alias("new")), "new", "left_semi").select("value")
        again = write_scratch(shared.unionByName(real).distinct(), "surrogates-again")
        if again.isEmpty():
            return drawn.filter("draw > 0").select("value", "draw")
        moved = drawn.join(again.withColumn("again", F.lit(1)), "value", "left").withColumn("next", F.col("draw") + F.coalesce("again", F.lit(0)))
        new = F.when(F.col("again").isNull(), F.col("new")).otherwise(surrogate(F.col("value"), key, F.col("next")))
        drawn = write_scratch(moved.select("value", F.col("next").alias("draw"), new.alias("new")), "surrogates")


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with found values in the text replaced, and their number in ``n_replaced``."""
    found = F.regexp_extract_all(text_col, F.lit(ENTITY), 0)
    named = docs.select(F.xxhash64(text_col).alias("_of"), F.explode(found).alias("place")).distinct()
    places = named.select("_of", F.explode(identities(F.col("place"))).alias("value")).distinct()
    places = write_scratch(places, "surrogate-places")
    redrawn = redrawn_values(places.select("value").distinct(), key)
    redrawn = places.join(redrawn, "value").groupBy("_of").agg(F.map_from_entries(F.collect_list(F.struct("value", "draw"))).alias("_draws"))
    marked = docs.withColumn("_key", F.xxhash64(text_col)).join(write_scratch(redrawn, "surrogate-draws"), F.col("_key") == F.col("_of"), "left")

    def replaced(identity: Column) -> Column:
        return surrogate(identity, key, F.coalesce(F.element_at("_draws", identity), F.lit(0)))

    new = F.transform("_found", lambda place: F.transform(identities(place), replaced))
    marked = marked.withColumn("_found", found).withColumn("_new", F.zip_with("_found", new, written_like))
    gaps = F.split(F.col(text_col), ENTITY, -1)
    text = F.concat(F.array_join(F.zip_with(F.slice(gaps, 1, F.size("_new")), "_new", lambda gap, new: F.concat(gap, new)), ""), F.element_at(gaps, -1))
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x)).cast("long")
    names = [F.when(F.size("_found") > 0, text).otherwise(F.col(c)).alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "n_replaced"]
    return marked.select(*names, F.greatest(changed, F.lit(0)).alias("n_replaced"))


# ---- jobs over a folder of tables -------------------------------------------------


def run_surrogates(spark: SparkSession, tables_dir: str, key: str = TRIAL_KEY) -> DataFrame:
    """Every document with personal data and credentials replaced, and how many values that were."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_surrogates(docs, key)
