"""Replaces personal data by made-up data of the same kind, with DataFrame functions only.

The same value gets the same surrogate wherever it occurs, and two values never get the same one, so a text stays
readable and references stay intact. Only who knows the secret can tell which value a surrogate stands for.

Every letter and digit is replaced by a keyed one of its own alphabet: vowels by vowels, consonants by consonants,
Latin by Latin, Cyrillic by Cyrillic, Greek by Greek, capitals by capitals. Letters of further scripts become Latin. Names keep their last letter, which often shows the
gender. Surrogate mail addresses use the reserved domain `.example`, network addresses the reserved block 240.0.0.0/4.
Where a kind runs short of surrogates, some get longer.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadbook.functions.joins import bounded_broadcast

#: A name doesn't end in an apostrophe, a hyphen or a possessive 's, so that it is the same name wherever it stands.
NAME = r"\p{Lu}(?:\p{L}|['-](?=\p{L})(?!s(?!\p{L})))+"
TITLES = "Mr|Mrs|Ms|Miss|Dr|Mme|Mlle|Herr|Frau|Señor|Señora|Sr|Sra|Господин|Госпожа"
KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)++",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "phone": r"\+\d{1,3}(?:[ .-]?\(\d{1,4}\)|[ .-]?\d{2,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "card": r"(?<![\w.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    "secret": r"(?<!\w)(?:AKIA[0-9A-Z]{16}|(?=[A-Fa-f]*+\d)[0-9A-Fa-f]{16,}+)(?!\w)",
    "name": rf"(?=\p{{Lu}})(?<=\b(?:{TITLES})\.? (?:\p{{Lu}}[\p{{L}}'-]{{1,30}} )?){NAME}",
}
ENTITY = "|".join(KINDS.values())
#: A name in a text that has it after a title, as a whole word.
MENTION = r"(?<![\p{L}\p{N}_])(?:%s)(?![\p{L}\p{N}_])"
#: Letters and digits that may stand for each other.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "äöü", "àâéèêëîïôûù", "áíóú", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
             "αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ"]
#: What stands for a letter of no alphabet above, by the first pattern that it matches.
OTHER_LETTERS = {
    r"[\p{IsCyrillic}&&\p{Lu}]": "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    r"\p{IsCyrillic}": "бвгджзклмнпрстфхцчшщ",
    r"[\p{IsGreek}&&\p{Lu}]": "ΑΕΗΙΟΥΩ",
    r"\p{IsGreek}": "αεηιουω",
    r"\p{Lu}": "BCDFGHJKLMNPQRSTVWXYZ",
    r"\p{L}": "bcdfghjklmnpqrstvwxyz",
}
HEX_ALPHABETS = ["0123456789", "abcdef", "ABCDEF"]
KEY_ALPHABETS = ["0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
#: Tries after which surrogates get longer, so that no kind runs out of them.
SAME_LENGTH_TRIES = 2
#: Tries after which network addresses come from the block 2001:db8::/32, which has far more of them.
SHORT_ADDRESS_TRIES = 4


def _disguised(value: Column, whole: Column, secret: str, attempt: int, alphabets: list[str]) -> Column:
    """A part of the `whole` value with each letter and digit replaced by one of its alphabet, as a keyed hash says.

    The first try goes by the part alone, so that equal parts stay equal. Later ones go by the whole value, and in the
    end add more letters and digits of the same kinds.
    """
    key = F.lower(value) if attempt == 0 else F.lower(whole) if attempt < SAME_LENGTH_TRIES else whole
    if attempt >= SAME_LENGTH_TRIES:
        own = F.lower(F.regexp_replace(value, r"[^\p{L}\p{N}]", ""))
        value = F.concat(value, F.repeat(F.when(own == "", "0").otherwise(own), F.lit(attempt - SAME_LENGTH_TRIES + 1)))
    digest = F.sha2(F.concat_ws("\0", F.lit(secret), F.lit(str(attempt)), key), 512)
    sets = F.array(*map(F.lit, alphabets))

    def replaced(i: Column) -> Column:
        character = value.substr(i, F.lit(1))
        number = F.conv(digest.substr(i % 62 * 2 + 1, F.lit(3)), 16, 10).cast("int")
        listed = F.get(F.filter(sets, lambda x: F.contains(x, character)), F.lit(0))
        own = F.coalesce(listed, *(F.when(character.rlike(pattern), letters) for pattern, letters in OTHER_LETTERS.items()))
        return F.coalesce(own.substr(number % F.length(own) + 1, F.lit(1)), character)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), replaced), "")


def surrogate(value: Column, secret: str, attempt: int = 0) -> Column:
    """The surrogate of a value that ENTITY has found, in a given try."""
    plain = lambda part: _disguised(part, value, secret, attempt, ALPHABETS)
    octets = F.sha2(F.concat_ws("\0", F.lit(secret), F.lit(str(attempt)), value), 256)
    octet = lambda i: F.conv(octets.substr(2 * i + 1, 2), 16, 10).cast("int")
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)|^\+\d", 0)
    if attempt < SHORT_ADDRESS_TRIES:
        address = F.concat_ws(".", (octet(0) % 15 + 240).cast("string"), *(octet(i).cast("string") for i in (1, 2, 3)))
    else:
        address = F.concat_ws(":", F.lit("2001"), F.lit("db8"), *(octets.substr(4 * i + 1, 4) for i in range(6)))
    return (
        F.when(F.contains(value, F.lit("@")), F.concat(plain(F.substring_index(value, "@", 1)), F.lit("@"), plain(F.regexp_extract(value, r"@([\w-]+)", 1)), F.lit(".example")))
        .when(value.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), address)
        .when(value.startswith("+"), F.concat(country, plain(value.substr(F.length(country) + 1, F.length(value)))))
        .when(value.rlike("^AKIA[0-9A-Z]{16}$"), F.concat(F.lit("AKIA"), _disguised(value.substr(5, 16), value, secret, attempt, KEY_ALPHABETS)))
        .when(value.rlike(r"^(?=.*\d)[0-9A-Fa-f -]+$"), _disguised(value, value, secret, attempt, HEX_ALPHABETS))
        .otherwise(F.concat(plain(value.substr(F.lit(1), F.length(value) - 1)), F.right(value, F.lit(1))))
    )


def clashing(values: DataFrame, secret: str) -> DataFrame:
    """value and surrogate of those distinct `values` whose first surrogate is another's or a real value.

    Of the values that share a surrogate, the smallest keeps it. The others try again with other, later with longer
    surrogates, until each has its own.
    """
    values = values.select("value").distinct().checkpoint()
    taken, left, later = values.select(F.col("value").alias("surrogate")), values, None
    for attempt in count():
        first = F.row_number().over(Window.partitionBy("surrogate").orderBy("value")) == 1
        tried = left.withColumn("surrogate", surrogate(F.col("value"), secret, attempt)).withColumn("first", first)
        tried = tried.join(taken.withColumn("used", F.lit(True)), "surrogate", "left").withColumn("settled", F.col("first") & F.col("used").isNull()).select("value", "surrogate", "settled").checkpoint()
        settled = tried.where("settled").select("value", "surrogate")
        taken = taken.unionByName(settled.select("surrogate"))
        if attempt:
            later = later.unionByName(settled) if later else settled
        left = tried.where("NOT settled").select("value")
        if left.isEmpty():
            return later or settled.limit(0)


def _entities(found: Column) -> Column:
    """The pattern of what to replace in a text: ENTITY and, if that has `found` names, these names anywhere."""
    names = F.filter(F.array_distinct(found), lambda x: x.rlike(f"^{NAME}$") & ~x.rlike("^AKIA[0-9A-Z]{16}$"))
    longest_first = F.array_join(F.sort_array(names, asc=False), "|")
    return F.when(F.size(names) > 0, F.concat(F.lit(ENTITY + "|"), F.format_string(MENTION, longest_first))).otherwise(F.lit(ENTITY))


def pseudonymize(documents: DataFrame, secret: str) -> DataFrame:
    """All documents with personal data in `text` replaced, and `n_replaced`, how many places were.

    Found are mail, network and phone numbers, card numbers, access keys, long hexadecimal secrets and names after a
    title, with all other mentions of such a name in the same text. A null text stays null, with 0 places. Other columns are kept; one named n_replaced is replaced.
    """
    values = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    found = documents.select("doc_id", F.explode(F.array_distinct(values)).alias("value")).checkpoint()
    clashes = found.join(bounded_broadcast(clashing(found, secret)), "value")
    by_document = clashes.groupBy("doc_id").agg(F.map_from_entries(F.collect_set(F.struct("value", "surrogate"))).alias("_clashes")).withColumnRenamed("doc_id", "_id").checkpoint()
    joined = documents.drop("n_replaced").join(bounded_broadcast(by_document), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    replaced = F.transform("_values", lambda x: F.coalesce(F.col("_clashes")[x], surrogate(x, secret)))
    pieces = F.zip_with(F.split("text", F.col("_entities"), -1), replaced, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    return (
        joined.withColumn("_values", values).withColumn("_entities", _entities(F.col("_values")))
        .withColumn("_values", F.when(F.col("_entities") == ENTITY, F.col("_values")).otherwise(F.regexp_extract_all("text", F.col("_entities"), F.lit(0))))
        .withColumn("text", F.when(F.size("_values") > 0, F.array_join(pieces, "")).otherwise(F.col("text")))
        .withColumn("n_replaced", F.greatest(F.size("_values"), F.lit(0)))
        .drop("_id", "_clashes", "_values", "_entities")
    )
