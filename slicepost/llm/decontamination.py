"""Finding benchmark items in a corpus, even with other numbers, names and units in them.

Texts are reduced to templates, in which such values are typed slots. Windows of a document are
hash-joined to those of the benchmark, once as they stand and once as templates. A passage that
matches only as a template is a leak if it fills the slots consistently: where the item repeats a
value the passage does too, and different people stay different. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    explode_outer,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from slicepost.llm.corpus import (
    broadcast_join_if_small,
    select_texts,
    unique_column_name,
)
from slicepost.operators.joins import lookup
from slicepost.operators.sizing import fits_broadcast
from slicepost.sources.storage import materialize

# Scripts that put no spaces between words, and the length and voicing signs that the kana share.
_UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsBopomofo}\p{IsYi}\p{IsThai}\p{IsLao}\p{IsKhmer}"
    r"\p{IsMyanmar}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}\p{IsTai_Viet}\p{IsBalinese}"
    r"\p{IsJavanese}ーｰﾞﾟ"
)

# Every other character. The range spares most alphabets the search for their script.
_SPACED_CHAR_CLASS = rf"[\x00-෿[^{_UNSPACED_SCRIPTS}]]"

# A number, a word, one letter of an unspaced script, or a unit sign. Case and all other signs are
# ignored.
_TOKEN_PATTERN = (
    r"\p{N}++(?:[.,]\p{N}++)*+"
    rf"|[\p{{L}}&&{_SPACED_CHAR_CLASS}][\p{{L}}\p{{M}}&&{_SPACED_CHAR_CLASS}]*+"
    r"|\p{L}\p{M}*+|[%°\p{Sc}]"
)

_WINDOW, _SHORTEST_ITEM, _FEWEST_CHARS = 13, 8, 20

_NUMBER = "<number>"
_UNIT = "<unit>"
_NAME = "<name>"

# English words for numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
_UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches
    ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs
    pound pounds ton tons ml l liter liters litre litres cup cups gallon gallons second seconds
    minute minutes hour hours day days week weeks month months year years mph kph $ € £ ¥ cent
    cents dollar dollars euro euros % percent ° degree degrees
""".split()

# Words that open sentences and questions, and so are capitalised without being names.
_SENTENCE_STARTERS = """
    a after all an and answer as at before but by calculate compute each every find for from given
    he her his how if in it let of on she solve suppose that the their then there these they this
    to we what when where which while who why with you
""".split()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = _WINDOW,
    shortest_item: int = _SHORTEST_ITEM,
    fewest_chars: int = _FEWEST_CHARS,
) -> DataFrame:
    """The passages of ``docs`` that match items (``item_id``, ``text``) of ``benchmark``.

    A match is ``window`` tokens long, or a whole item if that is shorter. Items with fewer than
    ``shortest_item`` tokens match only verbatim, and only if those tokens, with a space between
    them, come to ``fewest_chars`` characters: a mere "yes" proves nothing.

    Each row has the ``document`` (its ``doc_id`` and a hash of its text), the passage's
    ``first_token`` and ``last_token`` from 0, whether it is ``verbatim``, and whether it is
    ``consistent``, which makes it a leak. Items that a passage matches alike share one row, with
    all of them in ``item_ids`` and the smallest as ``item_id``.
    """
    members = _build_benchmark_windows(benchmark, window, shortest_item, fewest_chars)
    findings = _find_document_hits(docs, members)
    passages = (
        _merge_hits_into_passages(findings, members)
        .groupBy("shape", "first_token", "last_token", "verbatim", "consistent")
        .agg(sort_array(collect_set(struct("item_id")))["item_id"].alias("item_ids"))
    )
    return findings.join(passages, "shape").select(
        "document",
        col("item_ids")[0].alias("item_id"),
        *[
            (col("start") + col(end) - 1).alias(end)
            for end in ("first_token", "last_token")
        ],
        "verbatim",
        "consistent",
        "item_ids",
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Each row's ``doc_id``, whether it is ``contaminated``, and the evidence.

    ``n_items`` counts the leaked items, and ``leak`` is ``verbatim``, ``reparameterised`` or null.
    Every row is judged by its own whole text, so repeated rows and rows with a null or shared id
    each get their own verdict. Null and empty texts are clean, as is everything when the benchmark
    is empty. Other columns are ignored. ``options`` are those of ``find_leaks``.
    """
    members = _build_benchmark_windows(benchmark, **options)
    findings = _find_document_hits(docs, members)
    leaks = _merge_hits_into_passages(findings, members).filter("consistent")
    verdicts = leaks.groupBy("shape").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        when(bool_or("verbatim"), "verbatim")
        .otherwise("reparameterised")
        .alias("leak"),
    )
    evidence = lookup(findings.select("document", "shape"), verdicts, "shape")
    rows = select_texts(docs).select("doc_id", _document_key().alias("document"))
    return lookup(rows, evidence, "document", "left").select(
        "doc_id",
        col("leak").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "leak",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """The rows, with all their columns, that ``flag_contamination`` finds clean."""
    key = unique_column_name(docs, "document")
    members = _build_benchmark_windows(benchmark, **options)
    findings = _find_document_hits(docs, members)
    # A verbatim window is a leak whichever items have it.
    consistent = _merge_hits_into_passages(
        findings.filter(~col("copied")), members
    ).filter("consistent")
    variants = lookup(findings, consistent.select("shape").distinct(), "shape", "semi")
    leaks = findings.filter("copied").unionByName(variants)
    leaking = materialize(leaks.select(col("document").alias(key)).distinct())
    return broadcast_join_if_small(
        docs.withColumn(key, _document_key()), leaking, key, "anti"
    ).drop(key)


def _document_key() -> Column:
    """A join key that tells apart different texts under one id, null included."""
    text = coalesce(col("text").cast("string"), lit(""))
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64(text).alias("hash")
    )


def _canonicalise_token(token: Column, word: Column) -> Column:
    return (
        when(word.isin(_UNITS), _UNIT)
        .when(word.isin(_NUMBER_WORDS), _NUMBER)
        # Most words start with a small ASCII letter, and are spared the patterns below.
        .when((token >= "a") & (token < "{"), word)
        .when(token.rlike(r"^\p{N}"), _NUMBER)
        .when(token.rlike(r"^\p{Lu}\p{Ll}") & ~word.isin(_SENTENCE_STARTERS), _NAME)
        .otherwise(word)
    )


def _with_templates(rows: DataFrame) -> DataFrame:
    """Add the lower-case ``words`` and the ``template`` of ``text``, and a hash of each token."""
    return (
        rows.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("template", zip_with("tokens", "words", _canonicalise_token))
        .withColumn("word_hashes", transform("words", lambda word: xxhash64(word)))
        .withColumn(
            "template_hashes", transform("template", lambda word: xxhash64(word))
        )
    )


def _key(verbatim: bool, width: Column | int) -> Column:
    hashes = "word_hashes" if verbatim else "template_hashes"
    return xxhash64(lit(verbatim), F.slice(hashes, col("at"), width))


def _explode_window_starts(width: Column | int) -> Column:
    last = size("words") - width + 1
    return explode(when(last > 0, sequence(lit(1), last)))


def _build_benchmark_windows(
    benchmark: DataFrame,
    window: int = _WINDOW,
    shortest_item: int = _SHORTEST_ITEM,
    fewest_chars: int = _FEWEST_CHARS,
) -> DataFrame:
    """Every window of every item. Those alike in key and repeated values are the same ``window``.

    ``back`` says for each slot how many tokens earlier the item first had that value.
    """

    def distance(word: Column, index: Column) -> Column:
        is_slot = col("template")[index] != word
        return when(is_slot, index + 1 - array_position("words", word))

    many_tokens = size("words") >= shortest_item
    many_chars = length(array_join("words", " ")) >= max(fewest_chars, 1)
    width = least(size("words"), lit(max(window, shortest_item)))
    windows = (
        _with_templates(benchmark.select("item_id", "text"))
        .withColumn("back", transform("words", distance))
        .withColumn("width", when(many_tokens | many_chars, width))
        .withColumn("at", _explode_window_starts(col("width")))
        .withColumn("back", F.slice("back", col("at"), col("width")))
    )
    # A template that is mostly slots would match any table of figures or list of names.
    worded = size(array_compact("back")) * 3 <= col("width") * 2
    as_written = windows.withColumns(
        {"key": _key(True, col("width")), "verbatim": lit(True), "back": array()}
    )
    as_template = windows.filter(many_tokens & worded).withColumns(
        {"key": _key(False, col("width")), "verbatim": lit(False)}
    )
    members = as_written.unionByName(as_template).select(
        "key", "verbatim", "width", "back", "item_id", col("at").alias("item_at")
    )
    return materialize(members.withColumn("window", xxhash64("key", "back")).distinct())


def _matches(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The windows of ``docs`` that the benchmark has, once however many items have them."""
    index = materialize(members.drop("item_id", "item_at").distinct())
    kinds = sorted(index.select("width", "verbatim").distinct().collect()) or [
        (_WINDOW, True)
    ]
    texts = select_texts(docs).select(_document_key().alias("document"), "text")
    if fits_broadcast(index):
        return _build_probe_windows(texts, kinds).join(broadcast(index), "key")
    # Bare hashes find the few documents whose windows are worth shuffling with their words.
    hits = lookup(
        _build_probe_windows(texts, kinds).select("document", "key"),
        index,
        "key",
        "semi",
    )
    hit = materialize(hits.select("document").distinct())
    suspects = broadcast_join_if_small(texts, hit, "document", "semi")
    return lookup(_build_probe_windows(suspects, kinds), index, "key")


def _build_probe_windows(texts: DataFrame, kinds: list[tuple[int, bool]]) -> DataFrame:
    widths = [width for width, _ in kinds]
    keys = [_key(verbatim, width) for width, verbatim in kinds]
    starts = _with_templates(texts).withColumn("at", _explode_window_starts(widths[0]))
    return starts.withColumn("key", explode(array(*keys))).select(
        "document",
        "at",
        "key",
        F.slice("words", col("at"), widths[-1]).alias("words"),
        F.slice("template", col("at"), widths[-1]).alias("template"),
    )


def _find_document_hits(docs: DataFrame, members: DataFrame) -> DataFrame:
    """One row for each document with matches: its ``hits``, and their digest as its ``shape``.

    Hits are placed from the ``start`` of the first, and their values are numbered in order of
    appearance, so that documents which quote the same thing in the same way have one shape.
    """

    def filling(back: Column, index: Column) -> Column:
        filled = struct(
            (index - back).alias("slot"),
            get("words", index).alias("value"),
            (get("template", index) == _NAME).alias("is_name"),
        )
        return when(back.isNotNull(), filled)

    def numbered(filled: Column) -> Column:
        return filled.withField("value", array_position("values", filled["value"]))

    def relative(hit: Column) -> Column:
        moved = hit.withField("at", hit["at"] - col("start"))
        return moved.withField("fillings", transform(hit["fillings"], numbered))

    hit = struct(
        "at", "window", array_compact(transform("back", filling)).alias("fillings")
    )
    gathered = (
        _matches(docs, members)
        .groupBy("document")
        .agg(
            F.min("at").alias("start"),
            bool_or("verbatim").alias("copied"),
            sort_array(collect_set(hit)).alias("hits"),
        )
        .withColumn("values", array_distinct(flatten("hits.fillings")["value"]))
    )
    findings = materialize(gathered).withColumn("hits", transform("hits", relative))
    return findings.withColumn("shape", sha2(to_json("hits"), 256)).drop("values")


def _merge_hits_into_passages(findings: DataFrame, members: DataFrame) -> DataFrame:
    """Gather the windows that lie against an item in the same way, and check their slots.

    This is done once for each shape, so that its documents and the items do not multiply.
    """

    def binding(filled: Column) -> Column:
        return filled.withField("slot", col("at") + filled["slot"])

    def all_differ(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    shapes = findings.select("shape", "hits").distinct()
    passages = (
        shapes.select("shape", inline("hits"))
        .join(members, "window")
        .withColumn("binding", explode_outer(transform("fillings", binding)))
        .groupBy("shape", "item_id", "verbatim", col("at") - col("item_at"))
        .agg(
            F.min("at").alias("first_token"),
            F.max(col("at") + col("width") - 1).alias("last_token"),
            collect_set("binding").alias("bindings"),
        )
    )
    names = F.filter("bindings", lambda bound: bound["is_name"])
    consistent = all_differ(col("bindings.slot")) & all_differ(names["value"])
    place = "shape", "item_id", "first_token", "last_token"
    return passages.select(*place, "verbatim", consistent.alias("consistent"))
