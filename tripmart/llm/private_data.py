"""Personal data replaced by consistent stand-ins.

Addresses, numbers, secrets and names found in a text are replaced by
surrogates that a secret key decides. A surrogate has the type and format of
what it replaces (a given name keeps its gender and script, a number its layout), so
texts stay natural. The same value gets the same surrogate everywhere, also
when it is written in another layout, and two values never share one:
surrogates that clash are drawn again before any text is changed.

A person is found by a title or a given name. All name words that follow belong
to the name, and each of them is replaced wherever the same text has it, also
alone.

Everything is a Spark expression; no text leaves the JVM.
"""

from __future__ import annotations

import hashlib
import json
import secrets
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.operators.relational import broadcast_if_small
from tripmart.session import prepare, read_table

# Given names by script and gender. A name is replaced by another of its own list.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Abigail Adriana Agnieszka Aisha Alejandra Alexandra Alice Alicia Alison Amanda Amelia Amy Ana Andrea Angela Anita Anna Anne Annette Antonia Ashley Astrid Audrey "
        "Barbara Beatrice Beatriz Bernadette Betty Birgit Brenda Brigitte Camille Carla Carmen Carol Caroline Catherine Cecilia Charlotte Chiara Chloe Christina Christine Claire Clara Claudia Cynthia "
        "Danielle Deborah Denise Diana Diane Dolores Donna Dorothy Eleanor Elena Elisabeth Elizabeth Ellen Emily Emma Erika Esther Eva Evelyn Fatima Fiona Florence Frances Francesca Françoise "
        "Gabriela Gertrud Giulia Gloria Gudrun Hannah Heather Heike Heidi Helen Helena Hélène Ingrid Irene Isabel Isabella Jacqueline Jane Janet Janice Jasmine Jean Jennifer Jessica Joan Joanna Josephine Joyce Juana Judith Julia Julie "
        "Karen Karin Katarzyna Katharina Katherine Kathleen Kathryn Katie Kelly Kimberly Kristin Laura Lauren Leila Leticia Linda Lisa Lorraine Louise Lucia Lucy Luisa Madison Magdalena Margaret Margarita Maria María Marie Marina Marta Martha Martina Mary Megan Melissa Michelle Miriam Monica Monika "
        "Nancy Natalie Nathalie Nicole Nina Nora Olivia Pamela Patricia Paula Petra Philippa Pilar Priya Rachel Rebecca Regina Renate Rita Rosa Rosemary Ruth Sabine Samantha Sandra Sara Sarah Sharon Shirley Silvia Simone Sofia Sonia Sophia Sophie Stephanie Susan Susanne Sylvia "
        "Tamara Teresa Theresa Tiffany Ursula Valentina Valerie Vanessa Vera Veronica Victoria Virginia Wendy Yasmin Yvonne Zoe"
    ).split(),
    ("latin", "male"): (
        "Aaron Abdullah Adam Adrian Ahmed Alan Albert Alberto Alejandro Alexander Alfred Ali Allen Andreas Andrew Anthony Antoine Antonio Arthur Arturo Benjamin Bernard Bernd Brandon Brian Bruce Bruno Bryan "
        "Carl Carlos Charles Christian Christopher Claude Craig Daniel David Dennis Diego Dieter Dietrich Dominic Donald Douglas Eduardo Edward Emmanuel Enrique Eric Erich Ernst Ethan Eugene Fabian Felipe Felix Fernando Francesco Francis Francisco François Frank Frederick Friedrich "
        "Gabriel Gary Geoffrey George Georg Gerald Gerhard Giovanni Giuseppe Gregory Guillaume Günter Gustav Hans Harold Harry Hassan Heinrich Heinz Helmut Henri Henry Herbert Hiroshi Horst Howard Hugo Ibrahim Ignacio Ivan Jack Jacob Jacques Jakob James Jan Jason Javier Jeffrey Jeremy Jerry Jesse Joachim Joe Johann Johannes John Jonathan Jorge Jose José Joseph Joshua Juan Julian Jürgen Justin "
        "Karl Keith Kenneth Kevin Klaus Krzysztof Kurt Kyle Larry Lars Laurent Lawrence Leonard Leonardo Liam Lorenzo Louis Luca Lucas Luis Lukas Manfred Manuel Marcel Marco Marcus Mario Mark Markus Martin Matthew Matthias Maurice Max Maximilian Michael Michel Miguel Mohamed Mohammed Muhammad "
        "Nathan Nicholas Nicolas Niels Noah Norbert Oliver Olivier Omar Oscar Otto Pablo Patrick Paul Pedro Peter Philip Philippe Pierre Piotr Rafael Rainer Ralph Ramon Raymond Ricardo Richard Robert Roberto Roger Roland Ronald Rudolf Russell Ryan "
        "Samuel Sebastian Sergio Simon Stefan Stephen Steven Terry Theodore Thomas Timothy Tobias Tyler Ulrich Uwe Vincent Walter Wayne Werner Wilhelm William Wolfgang Xavier Yusuf Zachary"
    ).split(),
    ("cyrillic", "female"): (
        "Алина Алла Анастасия Анна Валентина Вера Виктория Галина Дарья Екатерина Елена Елизавета Ирина Ксения Лариса Любовь Людмила Марина Мария Надежда Наталия Наталья Нина Оксана Ольга Полина Светлана София Тамара Татьяна Юлия"
    ).split(),
    ("cyrillic", "male"): (
        "Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валерий Василий Виктор Виталий Владимир Вячеслав Геннадий Георгий Григорий Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Сергей Станислав Степан Фёдор Юрий"
    ).split(),
}
TITLES = "Mr Mrs Ms Miss Dr Prof Professor Herr Frau Monsieur Madame Señor Señora".split()
# Syllables that surrogate surnames are built from, sixteen for each script.
SYLLABLES = {
    "latin": "ba den fer gan hol kes lim mar nor pel quin ros sal tor ven wick".split(),
    "cyrillic": "бал вер гор дем зар кал лит мор нев пет рос сем тар фил чер шум".split(),
}

def _any_of(words: list[str]) -> str:
    """A pattern for any of the words, told apart by their first letter first."""
    rest = {first: "|".join(sorted((w[1:] for w in words if w[0] == first), key=len, reverse=True)) for first in sorted({w[0] for w in words})}
    return "(?:" + "|".join(f"{first}(?:{more})" for first, more in rest.items()) + ")"


NAME = r"\p{Lu}(?:\p{L}{1,30}|(?=['’]\p{L}{2}))(?:['’-]\p{L}{2,30}){0,3}"
BETWEEN = r"(?:\p{Lu}\.|van|von|der|den|de|da|das|dos|del|della|di|du|la|le|el|al|bin|ibn|y|zu|zur)"
# A title or a given name and all the name words after it.
PERSON = (
    rf"(?<!\p{{L}})(?=\p{{Lu}})(?:(?:{'|'.join(TITLES)})\.?|(?iu:{_any_of([name for names in GIVEN_NAMES.values() for name in names])})(?:-\p{{L}}{{2,30}})?)"
    rf"(?:(?: {BETWEEN}){{0,3}} {NAME}){{1,5}}"
)
KEY_SETTING = "spark.tripmart.surrogate.key"
SECRET_LABEL = r"(?:password|passwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?"
# What counts as personal data, in the order of preference at one place of the text.
PATTERNS = {
    "secret": rf"\b(?i:{SECRET_LABEL})[A-Za-z0-9+/_.~-]{{8,200}}",
    "email": r"\b[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9](?:[A-Za-z0-9.-]{0,250}[A-Za-z0-9])?\.[A-Za-z]{2,}\b",
    "ip": r"\b(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)\b(?!\.\d)",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}\b|\(\d{3}\) ?\d{3}[ .-]\d{4}\b|\b\d{3}[.-]\d{3}[.-]\d{4}\b",
    "card": r"\b\d(?:[ -]?\d){12,18}\b",
    "number": r"\b\d{3}-\d{2}-\d{4}\b",
}
PRIVATE = "|".join(f"(?:{p})" for p in PATTERNS.values())
BROADCAST_ROWS = 200_000


def _private_pattern(text: Column) -> Column:
    """What to replace in a text: the patterns above and every word of the names that the text has."""
    people = F.regexp_extract_all(text, F.lit(PERSON), F.lit(0))
    words = F.flatten(F.transform(people, lambda person: F.regexp_extract_all(person, F.lit(NAME), F.lit(0))))
    names = F.reverse(F.array_sort(F.array_except(words, F.array(*map(F.lit, TITLES)))))  # longer ones before their beginnings
    return F.when(F.size(names) > 0, F.concat(F.lit(rf"{PRIVATE}|(?<!\p{{L}})(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})"))).otherwise(PRIVATE)


def _renamed(name: Column, key: str) -> Column:
    """For a lower-case given name another of its list; null for other words."""
    renamed = {}
    for (script, gender), names in GIVEN_NAMES.items():
        turn = 1 + int(hashlib.sha256(f"{key}|{script}|{gender}".encode()).hexdigest(), 16) % (len(names) - 1)
        renamed |= {name.lower(): names[(i + turn) % len(names)].lower() for i, name in enumerate(names)}
    return F.element_at(F.from_json(F.lit(json.dumps(renamed)), "map<string,string>"), name)


def _with(items: Column, **fields: Callable[[Column], Column]) -> Column:
    """Add fields to an array of structs, each built from the fields before it.

    Every field is a pass of its own over the (short) array, so that an
    expression used many times is computed, and planned, once.
    """

    def add(name: str, build: Callable[[Column], Column]) -> Callable[[Column], Column]:
        return lambda e: e.withField(name, build(e))

    for name, build in fields.items():
        items = F.transform(items, add(name, build))
    return items


def _entities(found: Column) -> Column:
    """For each match its kind, lead (kept), core (replaced) and value (the core in one standard form)."""

    def kind(e: Column) -> Column:
        return reduce(lambda rest, k: F.when(e["found"].rlike(f"^(?:{PATTERNS[k]})$"), k).otherwise(rest), reversed(PATTERNS), F.when(_renamed(F.lower(e["found"]), "").isNotNull(), "given").otherwise("name"))

    def lead(e: Column) -> Column:
        return (
            F.when(e["kind"] == "secret", F.regexp_extract(e["found"], rf"^(?i:{SECRET_LABEL})", 0))
            .when(e["kind"] == "phone", F.regexp_extract(e["found"], r"^(.*?)(?:\d\D*){10}$", 1))
            .otherwise("")
        )

    def value(e: Column) -> Column:
        return (
            F.when(e["kind"].isin("phone", "card", "number"), F.regexp_replace(e["core"], r"\D", ""))
            .when(e["kind"] == "account", F.replace(e["core"], F.lit(" ")))
            .when(e["kind"] == "secret", e["core"])
            .otherwise(F.lower(e["core"]))
        )

    matches = F.transform(found, lambda text: F.struct(text.alias("found")))
    return _with(matches, kind=kind, lead=lead, core=lambda e: F.substr(e["found"], F.length(e["lead"]) + 1), value=value)


def _surrogates(entities: Column, key: str) -> Column:
    """Add ``surrogate``, the stand-in for ``value`` that the key and the ``attempt`` decide."""

    def octet(e: Column, i: int) -> Column:
        return F.conv(F.substr(e["drawn"], F.lit(2 * i + 1), F.lit(2)), 16, 10).cast("int")

    def like(text: Column, digits: Column, letters: Column) -> Column:
        """Each digit by a digit, each letter by a letter of its case; other characters stay."""

        def swap(c: Column, i: Column) -> Column:
            letter = F.substr(letters, i % 64 + 1, F.lit(1))
            return F.when(c.rlike("[0-9]"), F.substr(digits, i % 64 + 1, F.lit(1))).when(c.rlike("[a-z]"), letter).when(c.rlike("[A-Z]"), F.upper(letter)).otherwise(c)

        return F.array_join(F.transform(F.split(text, ""), swap), "")

    def email(e: Column) -> Column:
        name = like(F.substring_index(e["value"], "@", 1), e["digits"], e["letters"])
        return F.concat(name, e["more"], F.lit("@example."), F.element_at(F.array(*map(F.lit, ("com", "org", "net"))), octet(e, 31) % 3 + 1))

    def card(e: Column) -> Column:
        """Digits that end in a valid check digit."""
        doubled = F.transform(F.split(F.reverse(e["body"]), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(d > "4", 9).otherwise(0)).otherwise(d.cast("int")))
        return F.concat(e["body"], ((10 - F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10) % 10).cast("string"))

    def surname(e: Column, script: str) -> Column:
        parts = F.array(*map(F.lit, SYLLABLES[script]))
        syllables = [F.element_at(parts, octet(e, i) % 16 + 1) for i in range(8)]
        return F.concat(*syllables[:4], F.when(e["attempt"] >= 3, F.concat(*syllables[4:])).otherwise(""))

    def name(e: Column) -> Column:
        cyrillic = F.concat(surname(e, "cyrillic"), F.when(e["value"].endswith("а"), "ова").otherwise("ов"))
        return F.when(e["value"].rlike(r"\p{IsCyrillic}"), cyrillic).otherwise(surname(e, "latin"))

    def surrogate(e: Column) -> Column:
        address = F.concat_ws(".", (octet(e, 0) % 16 + 240).cast("string"), *[octet(e, i).cast("string") for i in (1, 2, 3)])  # a reserved range
        account = F.concat(F.substr(e["value"], F.lit(1), F.lit(2)), like(F.substr(e["value"], F.lit(3)), e["digits"], e["letters"]))
        secret = like(e["value"], e["digits"], F.translate(e["drawn"], "0123456789", "abcdefbcde"))
        return (
            F.when(e["kind"] == "email", email(e))
            .when(e["kind"] == "ip", address)
            .when(e["kind"] == "card", card(e))
            .when(e["kind"] == "secret", secret)
            .when(e["kind"] == "account", account)
            .when(e["kind"] == "given", _renamed(e["value"], key))
            .when(e["kind"] == "name", name(e))
            .otherwise(F.substr(e["digits"], F.lit(1), F.length(e["value"])))
        )

    return _with(
        entities,
        drawn=lambda e: F.sha2(F.concat_ws("|", F.lit(key), e["kind"], e["value"], e["attempt"].cast("string")), 256),
        digits=lambda e: F.translate(e["drawn"], "abcdef", "172839"),
        letters=lambda e: F.translate(e["drawn"], "0123456789abcdef", "bcdfghjklmnprstv"),
        more=lambda e: F.when(e["attempt"] >= 3, F.substr(e["letters"], F.lit(41), F.lit(8))).otherwise(""),  # room where short values run out
        body=lambda e: F.substr(e["digits"], F.lit(1), F.length(e["value"]) - 1),
        surrogate=surrogate,
    )


def _written_like(e: Column) -> Column:
    """The surrogate in the layout of the text it replaces."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))

    def step(done: Column, c: Column) -> Column:
        swapped = c.rlike("[0-9A-Za-z]")
        text = F.concat(done["text"], F.when(swapped, F.substr(e["surrogate"], done["at"], F.lit(1))).otherwise(c))
        return F.struct(text.alias("text"), (done["at"] + swapped.cast("int")).alias("at"))

    laid = F.aggregate(F.split(e["core"], ""), start, step, lambda done: done["text"])
    name = F.when(e["core"] == F.upper(e["core"]), F.upper(e["surrogate"])).otherwise(F.initcap(e["surrogate"]))
    return F.when(e["kind"].isin("phone", "card", "number", "account"), laid).when(e["kind"].isin("name", "given"), name).otherwise(e["surrogate"])


def surrogate_attempts(values: DataFrame, key: str) -> DataFrame:
    """For distinct ``kind`` and ``value``: the ``attempt`` whose surrogate no other value has and no real value equals."""
    state = values.withColumn("attempt", F.lit(0))
    while True:
        drawn = state.withColumn("surrogate", _surrogates(F.array(F.struct("kind", "value", "attempt")), key)[0]["surrogate"])
        real = values.select(F.col("kind").alias("__kind"), F.col("value").alias("__value"))
        first = Window.partitionBy("kind", "surrogate").orderBy("attempt", "value")
        judged = drawn.join(real, (F.col("kind") == F.col("__kind")) & (F.col("surrogate") == F.col("__value")), "left").withColumn(
            "clash", F.col("__value").isNotNull() | (F.row_number().over(first) > 1)
        )
        state = judged.select("kind", "value", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"), "clash").checkpoint()
        if state.filter("clash").isEmpty():
            return state.drop("clash")
        state = state.drop("clash")


def replace_private_data(docs: DataFrame, key: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced by surrogates under the secret ``key``.

    Null and empty texts, and texts without personal data, stay as they are.
    Rows with null or repeated ids are replaced like all others.
    """
    found = F.regexp_extract_all(text, _private_pattern(F.col(text)), F.lit(0))
    entities = docs.select(F.col(id_column).alias("__id"), F.explode(_entities(F.array_distinct(found))).alias("e"))
    # Stored once: a few values per text that has any, read again for the clashes.
    mentions = entities.select("__id", "e.kind", "e.value").filter("kind <> 'given'").distinct().checkpoint()
    again = surrogate_attempts(mentions.select("kind", "value").distinct(), key).filter("attempt > 0")
    by_text = mentions.join(again, ["kind", "value"]).groupBy("__id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws("|", "kind", "value"), "attempt"))).alias("__attempts")
    ).checkpoint()
    known = docs.join(broadcast_if_small(by_text, BROADCAST_ROWS), F.col(id_column).eqNullSafe(F.col("__id")), "left")
    known = known.withColumn("__pattern", _private_pattern(F.col(text))).withColumn("__found", F.regexp_extract_all(text, "__pattern", F.lit(0)))
    drawn = _surrogates(
        _with(_entities(F.col("__found")), attempt=lambda e: F.coalesce(F.element_at("__attempts", F.concat_ws("|", e["kind"], e["value"])), F.lit(0))), key
    )
    stand_ins = F.transform(drawn, lambda e: F.concat(e["lead"], _written_like(e)))
    joined = F.array_join(F.zip_with(F.split(text, F.col("__pattern"), -1), stand_ins, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    changed = F.when(F.size("__found") > 0, joined).otherwise(F.col(text))
    return known.select(*[changed.alias(c) if c == text else F.col(c) for c in docs.columns])


def surrogate_key(spark: SparkSession) -> str:
    """The secret key from the session's settings; where it has none, a random one for this run alone.

    Runs that must give a value the same surrogate need the setting. A key that
    others know lets them try out which values stand behind the surrogates.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def run_private_data_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    prepare(spark)
    return replace_private_data(read_table(spark, tables_dir, "documents"), surrogate_key(spark))
