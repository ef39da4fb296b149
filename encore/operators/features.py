"""Feature encoders as column expressions over post and viewer attributes.

All encoders are built-in higher-order functions (transform, filter,
aggregate) over arrays, so they stay inside whole-stage code generation: no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.parse import after_colon, before_colon, number, one_hot, zeros

# Music-language codes in slot order; feed-language codes 1-4 in slot order.
MUSIC_LANG_KEYS = ["7", "96", "16", "8"]
FEED_LANG_KEYS = ["1", "2", "3", "4"]
# New music-language code -> old code.
LANG_NEW_TO_OLD = {"7": "1", "96": "2", "16": "3", "8": "4"}
# Smoothing of click-through (clicks + a) / (impressions + b).
CTR_PRIOR = (100, 1000)
PROFILE_PRIOR = (100, 10000)
NO_STATS_CTR = 0.1
# Post type names and their numeric codes; share_comment (31) is excluded.
POST_TYPE_CODES = {
    "share_playlist": 13, "share_djprogram": 17, "share_album": 19, "share_mv": 21, "forward": 22,
    "share_column": 24, "share_djradio": 28, "share_artist": 36, "share_concert": 38, "pub_video": 39,
    "share_video": 41,
}
# Algorithm families, first match wins: (family, numeric code, test).
ALG_FAMILIES = [
    (0, 6, lambda a: a.contains("hotEvent")),
    (1, -1, lambda a: a.startswith("category")),
    (2, 5, lambda a: a.startswith("goodEvent")),
    (3, 11, lambda a: a.contains("keyword")),
    (4, 4, lambda a: a.contains("itembased")),
    (5, -12, lambda a: a.startswith("tag_E")),
    (6, -2, lambda a: F.lower(a).contains("artist")),
    (7, 2, lambda a: a.startswith("playaction")),
    (8, -10, lambda a: a == "userEvent"),
]
OTHER_FAMILY = 9
# Algorithm prefixes in slot order.
ALG_PREFIXES = ["hotEvent", "category", "goodEvent", "keyword", "itembased", "tag", "artist", "song", "creator"]


def magnitude_slot(x: Column) -> Column:
    """0 -> 0; 1..99999 -> number of decimal digits - 1; anything else -> 4."""
    return F.when(x == 0, 0).when((x >= 1) & (x <= 99999), F.length(x.cast("string")) - 1).otherwise(4)


def magnitude_vector(x: Column) -> Column:
    return one_hot(magnitude_slot(x), 5)


def smoothed(num: Column, den: Column, a: float, b: float) -> Column:
    return (num + F.lit(a)) / (den + F.lit(b))


def weighted_entries(text: Column) -> Column:
    """`key:weight,...` -> array of (k, w) for well-formed entries: trimmed key,
    numeric weight (not NaN)."""
    parsed = F.transform(F.split(text, ","), lambda e: F.struct(
        F.trim(before_colon(e)).alias("k"), number(after_colon(e)).alias("w")))
    return F.filter(parsed, lambda x: x["w"].isNotNull() & ~F.isnan(x["w"]) & (F.length(x["k"]) > 0))


def last_weight(entries: Column, key: str) -> Column:
    """Weight of the last valid entry for a key; null when absent."""
    return F.try_element_at(F.filter(entries, lambda x: x["k"] == key), F.lit(-1))["w"]


def music_language_vector(text: Column, min_weight: float = 0.1) -> Column:
    """Slots 0-3: weights of keys 7, 96, 16, 8 above min_weight, else 0; slot 4
    is 1 when none of them is set (also for a null text)."""
    entries = F.coalesce(weighted_entries(text), F.array().cast("array<struct<k:string,w:double>>"))
    slots = [F.coalesce(F.when(last_weight(entries, k) > min_weight, last_weight(entries, k)), F.lit(0.0))
             for k in MUSIC_LANG_KEYS]
    other = F.when(sum([F.when(s != 0, 1).otherwise(0) for s in slots]) == 0, 1.0).otherwise(0.0)
    return F.array(*[s.cast("double") for s in slots], other)


def _key_is(key: str):
    return lambda x: x["k"] == key


def feed_language_vector(text: Column) -> Column:
    """Slots 0-3: 1 for keys 1-4 present; slot 4 is 1 when none is."""
    entries = F.coalesce(weighted_entries(text), F.array().cast("array<struct<k:string,w:double>>"))
    slots = [F.when(F.exists(entries, _key_is(k)), 1.0).otherwise(0.0) for k in FEED_LANG_KEYS]
    other = F.when(sum([F.when(s != 0, 1).otherwise(0) for s in slots]) == 0, 1.0).otherwise(0.0)
    return F.array(*slots, other)


def remap_language_keys(text: Column, mapping=LANG_NEW_TO_OLD) -> Column:
    """Rewrite `key:weight` keys through `mapping`; other entries drop; the text
    'null' when nothing remains."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    entries = F.filter(F.split(text, ","), lambda e: F.instr(e, ":") > 0)
    mapped = F.transform(entries, lambda e: F.struct(m[before_colon(e)].alias("k"), after_colon(e).alias("w")))
    kept = F.filter(mapped, lambda x: x["k"].isNotNull())
    joined = F.array_join(F.transform(kept, lambda x: F.concat(x["k"], F.lit(":"), x["w"])), ",")
    return F.when(F.size(kept) > 0, joined).otherwise(F.lit("null"))


def post_language_vector(lang: Column) -> Column:
    """Values 1-4 -> slot value-1; other non-null -> slot 4; null -> zeros."""
    slot = F.when(lang.between(1, 4), lang - 1).when(lang.isNotNull(), 4)
    return F.when(lang.isNull(), zeros(5)).otherwise(one_hot(slot, 5))


def cross(a: Column, b: Column, size: int) -> Column:
    """Element-wise product; zeros when either side is null or all zero."""
    prod = F.zip_with(a, b, lambda x, y: x * y)
    empty = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + F.abs(x)) == 0
    empty_b = F.aggregate(b, F.lit(0.0), lambda acc, x: acc + F.abs(x)) == 0
    return F.when(a.isNull() | b.isNull() | empty | empty_b, zeros(size)).otherwise(prod)


def segment_entry(segments: Column, segment: str, slot: Column) -> Column:
    """First entry of a segment statistics list for (segment, slot)."""
    return F.get(F.filter(segments, lambda s: (s["segment"] == segment) & (s["slot"] == slot)), 0)


def viewer_segment_vector(segments: Column, segment: str, slot: Column, size: int) -> Column:
    """Only the viewer's slot set, to (clicks + 100) / (impressions + 1000) of
    the post's entry for that slot, or 0.1 without one; all zeros when the
    viewer's slot is unknown."""
    e = segment_entry(segments, segment, slot)
    rate = F.when(e.isNull(), F.lit(NO_STATS_CTR)).otherwise(
        smoothed(F.coalesce(e["clicks"], F.lit(0)), F.coalesce(e["impressions"], F.lit(0)), *CTR_PRIOR))
    vec = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                      lambda i: F.when(i == slot, rate).otherwise(F.lit(0.0)).cast("double"))
    return F.when(slot.isNull(), zeros(size)).otherwise(vec)


def age_slot(age: Column) -> Column:
    return F.when(age.between(0, 3), age)


def gender_slot(gender: Column) -> Column:
    return F.when(gender.isin(1, 2), gender).when(gender.isNotNull(), 0)


def alg_family(alg: Column) -> tuple[Column, Column]:
    """(family, code) of an algorithm tag by the ordered family rules."""
    fam, code = F.lit(OTHER_FAMILY), F.lit(None).cast("int")
    for f, c, test in reversed(ALG_FAMILIES):
        hit = F.coalesce(test(alg), F.lit(False))
        fam = F.when(hit, F.lit(f)).otherwise(fam)
        code = F.when(hit, F.lit(c)).otherwise(code)
    return fam, code


def post_type_code(name: Column) -> Column:
    m = F.create_map(*[x for k, v in POST_TYPE_CODES.items() for x in (F.lit(k), F.lit(v))])
    return m[name]


def encode_one_hot(value: Column, vocab: list, other: bool = True) -> Column:
    """Fixed-vocabulary one-hot: slot i for vocab[i]; with `other`, a final
    slot for any other non-null value; null (or unknown without `other`) is
    all zeros."""
    slot = None
    for i, v in enumerate(vocab):
        slot = F.when(value == F.lit(v), F.lit(i)) if slot is None else slot.when(value == F.lit(v), F.lit(i))
    if other:
        slot = slot.when(value.isNotNull(), F.lit(len(vocab)))
    size = len(vocab) + (1 if other else 0)
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda i: F.when(i == slot, F.lit(1.0)).otherwise(F.lit(0.0)))


def known_or_other(value: Column, vocab: list[str]) -> Column:
    """One-hot vector with a last slot for values outside the vocabulary, null included."""
    slot = F.array_position(F.array(*map(F.lit, vocab)).cast("array<string>"), value)
    return one_hot(F.when(slot > 0, slot - 1).otherwise(len(vocab)), len(vocab) + 1)


def category_weights(text: Column, vocabulary: Column) -> Column:
    """Weight of each category of the array `vocabulary` in `key:weight,...`: its last numeric one, else 0; NaN counts as 0."""
    parsed = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda e: F.struct(
        before_colon(e).alias("k"), number(before_colon(after_colon(e))).alias("w")))
    entries = F.filter(parsed, lambda x: x["w"].isNotNull())
    return F.transform(vocabulary, lambda c: F.coalesce(F.nanvl(
        F.try_element_at(F.filter(entries, lambda x: x["k"] == c), F.lit(-1))["w"], F.lit(0.0)), F.lit(0.0)))


def parent_category(category: Column) -> Column:
    """cat_007 for cat_007_1; null for a category of the top level."""
    parent = F.regexp_extract(category, r"^(.+_[^_]+)_[^_]+$", 1)
    return F.when(parent != "", parent)


def hierarchy_weights(entries: Column, vocabulary: Column) -> Column:
    """Greatest weight of each category of `vocabulary` among `entries` (k, w), as a category or as a parent.

    One more slot at the end holds that of parents outside the vocabulary.
    """
    both = F.transform(entries, lambda x: F.struct(x["k"].alias("k"), parent_category(x["k"]).alias("p"), x["w"].alias("w")))

    def greatest(chosen: Column) -> Column:
        return F.coalesce(F.array_max(F.transform(chosen, lambda x: x["w"])), F.lit(0.0))

    known = F.transform(vocabulary, lambda c: greatest(F.filter(both, lambda x: (x["k"] == c) | (x["p"] == c))))
    return F.concat(known, F.array(greatest(F.filter(both, lambda x: x["p"].isNotNull() & ~F.array_contains(vocabulary, x["p"])))))
