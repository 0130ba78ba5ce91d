"""Replace personal data by consistent surrogates of the same form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.storage import settle

# Phone numbers with a country code; North American ones; ones with a leading zero, in groups or in pairs.
_PHONES = [
    r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)",
    r"(?<![.+-])(?:1[ .-])?(?:\(\d{3}\) ?|[2-9]\d{2}[ .-])\d{3}[ .-]\d{4}(?![\w-]|\.\d)",
    r"(?<![.+-])(?:\(0[1-9]\d{0,3}\) ?|0[1-9]\d{1,3}[ /-])(?=(?:[ -]?\d){6})\d{2,8}(?:[ -]\d{2,4}){0,3}(?![\w-]|\.\d)",
    r"(?<![.+-])0[1-9](?:[ .-]\d{2}){4}(?![\w-]|\.\d)",
]

# Patterns of personal data and secrets, tried in this order at each place.
ENTITIES = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)++",  # possessive: no recursion on long addresses
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "phone": rf"(?<!\w)(?:{'|'.join(_PHONES)})",
    "card": r"(?<![\w.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "cloud_key": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
    "secret": r"(?<=[=:]\s{0,3}[\"']?)(?<=(?i:password|passwd|token|secret|api_key)\s{0,3}[=:]\s{0,3}[\"']?)[^\s\"'=:]{5,}[^\s\"'=:.,;]",
    "name": r"(?<!\p{L})(?:Mrs|Mr|Ms|Herr|Frau|Monsieur|Madame|Señora|Señor|Господин|Госпожа)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
}
# None starts inside a word; checking that first settles most places at once.
ANY_ENTITY = r"(?<!\w)(?:" + "|".join(f"(?:{p})" for p in ENTITIES.values()) + ")"

# Characters that may stand for each other, so that a surrogate keeps script, case and sound.
_ALIKE = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúàèêäöü", "аеиоуыэюя",
          "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ"]

# Syllables of given names in Latin and Cyrillic script: a first one, some from the middle and a last one,
# whose ending suits the gender.
_FIRST = ("Al Be Ca Da El Fa Ga He Is Ju Ka Li Ma No Ol Pa Ro Sa Ta Vi".split(), "Ал Бе Ва Га Да Е За И Ка Ли Ма Ни О Па Ро Са Та У Фе Ю".split())
_MIDDLE = ("la ri ne mi do ve sa ti lo ra ni de va li ro me".split(), "ла ри не ми до ве са ти ло ра ни де ва ли ро ме".split())
_LAST = {
    "woman": ("na ra lia nia sa tta dia ya".split(), "на ра лия ния са тта дия ша".split()),
    "man": ("n r l s ton rik mon vin".split(), "н р л с тон рик мон вин".split()),
}
_WOMAN = "^(?:Mrs|Ms|Frau|Madame|Señora|Госпожа)[. ]"


def _scramble(text: Column, stream: Column, secret: Column) -> Column:
    """Swap every character for one of its kind, chosen by two hex digits of ``stream``.

    Letters of other scripts become Latin ones. In a ``secret``, so does all but separators.
    """
    def swap(c: Column, i: Column) -> Column:
        pick = F.conv(F.substring(stream, (i % 64) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        one_of = lambda kind: F.substring(F.lit(kind), pick % len(kind) + 1, F.lit(1))
        out = (F.when(c.rlike(r"\p{Lu}"), one_of(_ALIKE[4]))
               .when(c.rlike(r"[\p{L}\p{M}\p{N}]") | (secret & ~c.rlike("[-_./+]")), one_of(_ALIKE[2])).otherwise(c))
        for kind in _ALIKE:
            out = F.when(F.contains(F.lit(kind), c), one_of(kind)).otherwise(out)
        return out
    return F.when(text == "", "").otherwise(F.array_join(F.transform(F.split(text, ""), swap), ""))


def surrogate(value: Column, kind: Column, attempt: Column, key: str) -> Column:
    """The replacement of ``value`` under a secret ``key``; another ``attempt`` gives another one.

    Names come in parts: ``kind`` is family, or woman or man for a given name.
    Separators, lengths and what tells the type apart stay. Addresses move to the reserved
    domain example.org and the private network 10.0.0.0/8. Given names are made of syllables,
    one more with every attempt. From the fourth attempt on each of the others adds two characters, and network addresses are private ones of IPv6, so that there
    are surrogates for any number of values.
    """
    stream = F.sha2(F.concat_ws("\u0001", F.lit(key), kind, attempt.cast("string"), value), 512)
    byte = lambda i: F.conv(F.substring(stream, i * 2 + 1, 2), 16, 10)
    head = lambda pattern: F.regexp_extract(value, pattern, 0)
    cyrillic = value.rlike(r"\p{IsCyrillic}")
    one_of = lambda parts, i: F.element_at(F.array(*map(F.lit, parts)), byte(i % 64).cast("int") % len(parts) + 1)
    middles = lambda parts: F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda i: one_of(parts, i)), "")
    name = lambda first, middle, last: F.concat(one_of(first, F.lit(62)), middles(middle), one_of(last, F.lit(63)))
    given = lambda gender: F.when(cyrillic, name(_FIRST[1], _MIDDLE[1], _LAST[gender][1])).otherwise(name(_FIRST[0], _MIDDLE[0], _LAST[gender][0]))
    start = (F.when(kind == "phone", head(r"^(?:\+\d{1,3}(?=\D)|\(?0)")).when(kind == "card", head("^."))
             .when(kind == "cloud_key", "AKIA").otherwise(""))
    # The ending of a name often marks gender; two letters at least change.
    ending = F.right(value, F.least(F.lit(2), F.greatest(F.length(value) - 2, F.lit(0))))
    end = F.when(kind == "email", head("@.*$")).when(kind == "family", ending).otherwise("")
    more = F.substring(F.when(kind.isin("phone", "card", "social"), "00" * 50).when(cyrillic, "ба" * 50)
                       .otherwise("ba" * 50), F.lit(1), 2 * F.greatest(attempt - 2, F.lit(0)))
    middle = F.substring(value, F.length(start) + 1, F.length(value) - F.length(start) - F.length(end))
    changed = _scramble(F.concat(middle, more), stream, kind == "secret")
    group = lambda i: F.substring(stream, 4 * i + 1, 4)
    return (F.when((kind == "ip") & (attempt > 2), F.concat(F.lit("fd"), F.right(stream, F.lit(2)), F.lit(":"), group(0), F.lit(":"),
                                                            group(1), F.lit("::"), group(2)))
            .when(kind == "ip", F.concat_ws(".", F.lit("10"), byte(0), byte(1), byte(2)))
            .when(kind == "email", F.concat(changed, F.lit("@example.org")))
            .when(kind == "woman", given("woman")).when(kind == "man", given("man"))
            .when(kind == "family", F.concat(changed, end))
            .otherwise(F.concat(start, changed)))


def _kind(value: Column) -> Column:
    """The type of a found entity; secrets are what no other pattern describes."""
    out = F.lit("secret")
    for name, pattern in reversed([x for x in ENTITIES.items() if x[0] != "secret"]):
        out = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(out)
    return out


def _parts(value: Column, kind: Column) -> Column:
    """What gets a surrogate of its own: given and family name, or the whole value."""
    part = lambda kind, text: F.struct(kind.alias("kind"), text.alias("part"))
    words = F.split(value, " ")
    family = part(F.lit("family"), F.element_at(words, -1))
    given = part(F.when(value.rlike(_WOMAN), "woman").otherwise("man"), F.get(words, F.lit(1)))
    return (F.when((kind == "name") & (F.size(words) == 3), F.array(given, family))
            .when(kind == "name", F.array(family)).otherwise(F.array(part(kind, value))))


def surrogate_table(values: DataFrame, key: str, max_attempts: int = 50) -> DataFrame:
    """Give each distinct ``value`` a surrogate that no other value has and that is no value itself.

    The same holds for each given and family name, so people keep their name whether or not
    the given name is there, and families share theirs. Candidates that clash are drawn again
    under the next attempt, except that the least part of a clash keeps its own. Raises if
    clashes remain after ``max_attempts`` rounds.
    """
    entities = values.select("value").distinct().select("value", _kind(F.col("value")).alias("kind"))
    title = F.when(F.col("kind") == "name", F.regexp_extract("value", r"^\S+ ", 0)).otherwise("")
    places = (entities.select("value", title.alias("title"), F.posexplode(_parts(F.col("value"), F.col("kind"))).alias("at", "of"))
              .select("value", "title", "at", "of.*"))
    table = places.select("kind", "part").distinct().withColumn("attempt", F.lit(0))
    me = F.struct("kind", "part")
    for _ in range(max_attempts):
        table = settle(table.select("kind", "part", "attempt",
                                    surrogate(F.col("part"), F.col("kind"), F.col("attempt"), key).alias("surrogate")),
                       "surrogates")
        # One row per surrogate: its least part, and whether it is an original as well.
        taken = (table.select("surrogate", me.alias("user"), F.lit(False).alias("original"))
                 .unionByName(table.select(F.col("part").alias("surrogate"), me.alias("user"), F.lit(True).alias("original")))
                 .groupBy("surrogate").agg(F.count_if(~F.col("original")).alias("users"), F.bool_or("original").alias("original"),
                                           F.min(F.when(~F.col("original"), F.col("user"))).alias("owner"))
                 .where("users > 1 OR (users = 1 AND original)"))
        if taken.isEmpty():
            new = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "surrogate"))), lambda x: x["surrogate"]), " ")
            return (places.join(table, ["kind", "part"]).groupBy("value", "title").agg(F.max("attempt").alias("attempt"), new.alias("new"))
                    .select("value", "attempt", F.concat("title", "new").alias("surrogate")))
        clash = F.col("owner").isNotNull() & (F.col("original") | (F.col("owner") != me))
        table = (table.join(taken, "surrogate", "left")
                 .select("kind", "part", (F.col("attempt") + F.coalesce(clash, F.lit(False)).cast("int")).alias("attempt")))
    raise RuntimeError(f"surrogates still clash after {max_attempts} attempts")


def replace_personal_data(documents: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal data and secrets in whole texts by surrogates.

    The same value gets the same surrogate in all documents, and different values different
    ones, so references stay intact. Only documents in which something was found are
    shuffled; the others pass through.

    Returns one row per input row: ``id_col``, ``text`` and ``n_replaced``. A null text stays null.
    """
    plain = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = settle(plain.where(F.col("text").rlike(ANY_ENTITY))
                   .select("id", F.xxhash64("text").alias("print"),
                           F.split("text", ANY_ENTITY).alias("between"),
                           F.regexp_extract_all("text", F.lit(ANY_ENTITY), F.lit(0)).alias("values")), "found")
    values = found.select("id", "print", F.posexplode("values").alias("at", "value"))
    table = surrogate_table(values.select("value"), key)
    placed = (values.distinct().join(table, "value").groupBy("id", "print")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "surrogate"))), lambda x: x["surrogate"]).alias("new")))
    same = F.col("found.id").eqNullSafe(F.col("placed.id")) & (F.col("found.print") == F.col("placed.print"))
    replaced = (found.alias("found").join(placed.alias("placed"), same)
                .select("found.id", F.array_join(F.zip_with("between", "new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "").alias("text"),
                        F.size("new").cast("long").alias("n_replaced")))
    rest = plain.where(~F.coalesce(F.col("text").rlike(ANY_ENTITY), F.lit(False))).withColumn("n_replaced", F.lit(0).cast("long"))
    return rest.unionByName(replaced).withColumnRenamed("id", id_col)
