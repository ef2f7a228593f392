"""Column functions: tag counting and splitting, media codes, contract typing, JSON codec."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlake.functions import json_kinds as jk
from postlake.functions.codec import decode_post_permissive, encode_post
from postlake.functions.media import media_code
from postlake.functions.tags import tag_count, tag_split
from postlake.operators.messages import checked
from postlake.schemas import POST_FIELDS

TAG_CASES = [
    ("a,b,c", 3, ["a", "b", "c"]),
    ("a, b,  c", 3, ["a", "b", "c"]),
    (" a ,b ", 2, [" a ", "b "]),
    ("a,,b,", 4, ["a", "", "b", ""]),
    ("a,a", 2, ["a", "a"]),
    (",", 2, ["", ""]),
    ("", 1, [""]),
    ("a,\tb", 2, ["a", "b"]),
    ("a,\u000bb", 2, ["a", "b"]),
    ("a, b", 2, ["a", " b"]),
    (None, -1, None),
]


def test_tag_count_and_split(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TAG_CASES], "t string")
    rows = df.select(tag_count("t").alias("n"), tag_split("t").alias("a")).collect()
    for (text, n, arr), row in zip(TAG_CASES, rows):
        assert row["n"] == n, text
        assert row["a"] == arr, text


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab ,\t\n é")), max_size=12), min_size=1, max_size=20))
def test_count_equals_split_length(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    bad = df.filter(tag_count("t") != F.size(tag_split("t"))).count()
    assert bad == 0


MEDIA_CASES = [
    ("image", "i"),
    ("video", "v"),
    ("Image", "Image"),
    ("multi-video", "multi-v"),
    ("image image", "i i"),
    ("vimagedeo", "v"),
    ("", ""),
    (None, None),
]


def test_media_code(spark):
    df = spark.createDataFrame([(t,) for t, _ in MEDIA_CASES], "t string")
    got = [r[0] for r in df.select(media_code("t")).collect()]
    assert got == [want for _, want in MEDIA_CASES]


def _post(**overrides):
    """A made-up post for the test; ``...`` drops a field."""
    base = {
        "category": "travel",
        "index": 7,
        "unique_id": "id-1",
        "title": "t",
        "description": "d",
        "follower_count": "12k",
        "tag_list": "a,b",
        "is_image_or_video": "image",
        "image_src": "https://example.invalid/x.jpg",
        "downloaded": 1,
        "save_location": "/srv/media/travel/",
    }
    base.update(overrides)
    return {k: v for k, v in base.items() if v is not ...}


# Made-up payloads for the test, some deliberately broken:
# (payload text, expected reason, expected field) under the post contract.
VERDICT_CASES = [
    (json.dumps(_post()), None, None),
    (json.dumps({**_post(), "extra": 2}), None, None),
    (json.dumps(_post(follower_count=5)), None, None),
    (json.dumps(_post(index="7")), None, None),
    (json.dumps(_post(index="-7")), None, None),
    (json.dumps(_post(category="")), None, None),
    (json.dumps(_post(index=...)), "missing", "index"),
    (json.dumps(_post(title=None)), "missing", "title"),
    (json.dumps({"Unique_ID": "x", **{k: v for k, v in _post().items() if k != "unique_id"}}), "missing", "unique_id"),
    (json.dumps(_post(index=1.5)), "type", "index"),
    ('{"category": "c", "index": 3.0}', "type", "index"),
    (json.dumps(_post(downloaded=True)), "type", "downloaded"),
    (json.dumps(_post(index=" 7")), "type", "index"),
    (json.dumps(_post(index="+7")), "type", "index"),
    (json.dumps(_post(tag_list=["a"])), "type", "tag_list"),
    (json.dumps(_post(index=3000000000)), "range", "index"),
    (json.dumps(_post(index="3000000000")), "range", "index"),
    (json.dumps(_post(index=99999999999999999999)), "range", "index"),
    (json.dumps(_post(category=True, index=1.5)), "type", "category"),
    ('{"category": "x", "index": ', "malformed", None),
    ("", "malformed", None),
    (None, "malformed", None),
    ("[" + json.dumps(_post()) + "]", "not_object", None),
    ("12", "not_object", None),
    (json.dumps(_post(), indent=2), None, None),
    (json.dumps(_post()) + " zzz", "malformed", None),
    (json.dumps(_post()) * 2, "malformed", None),
    (json.dumps(_post())[:-1] + ', "extra": 1, "extra": 2}', None, None),
    (json.dumps(_post(index="7\n")), "type", "index"),
    (json.dumps(_post(index=10**39)), "range", "index"),
    (json.dumps(_post(index=0)).replace('"index": 0', '"index": 12345678901234567890.0'), "type", "index"),
    (json.dumps(_post(index=0)).replace('"index": 0', '"index": -0'), None, None),
    (json.dumps(_post(index=0)).replace('"index": 0', '"index": 1e2'), "type", "index"),
]


def test_contract_verdict(spark):
    rows = [(None if t is None else bytearray(t.encode()), i) for i, (t, _, _) in enumerate(VERDICT_CASES)]
    df = spark.createDataFrame(rows, "value binary, i int").select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("i").cast("bigint").alias("offset"), "value"
    )
    got = {r["offset"]: (r["reason"], r["field"]) for r in checked(df).collect()}
    for i, (text, reason, field) in enumerate(VERDICT_CASES):
        assert got[i] == (reason, field), text


def test_typed_fields_coerce_digit_strings_and_numbers(spark):
    text = json.dumps(_post(index="0042", follower_count=900, downloaded="-1"))
    df = spark.createDataFrame([(text,)], "t string")
    w = jk.with_members(df, "t")
    row = w.select(*jk.typed_fields()).first()
    assert row["index"] == 42 and row["downloaded"] == -1 and row["follower_count"] == "900"


def test_encode_is_ascii_and_decodes_back(spark):
    # Made-up post text with accents, emoji and CJK for the test.
    post = _post(title="Café ☕ 日本", description='quote " and \\ slash\nnewline')
    df = spark.createDataFrame([tuple(post[f] for f in POST_FIELDS)], ", ".join(
        f"{f} int" if f in ("index", "downloaded") else f"{f} string" for f in POST_FIELDS
    ))
    enc = df.select(encode_post().alias("value"))
    raw = bytes(enc.first()["value"])
    assert all(b < 128 for b in raw)
    assert json.loads(raw) == post
    back = enc.select(decode_post_permissive(F.col("value")).alias("p")).select("p.*").first().asDict()
    assert back == post


def test_permissive_decode_keeps_rows(spark):
    rows = [(bytearray(b'{"category": 5, "index": "7", "tag_list": ["a"]}'),), (bytearray(b"[1]"),), (None,)]
    out = spark.createDataFrame(rows, "value binary").select(decode_post_permissive(F.col("value")).alias("p"))
    got = out.select("p.category", "p.index", "p.tag_list").collect()
    assert got[0]["category"] == "5" and got[0]["index"] is None and json.loads(got[0]["tag_list"]) == ["a"]
    assert got[1]["category"] is None and got[2]["category"] is None


def test_only_one_whole_json_value_parses(spark):
    from postlake.functions.json_kinds import DIGITS, parse

    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} zzz', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1},"#end"', '{"a":', "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert {r["i"] for r in df.filter(parse(F.col("t")).isNotNull()).collect()} == {0, 1}
    assert [r[0] for r in spark.createDataFrame([("7",), ("7\n",), ("-0",)], "t string").select(F.col("t").rlike(DIGITS)).collect()] == [True, False, True]


WRITTEN_NUMBERS = ["1.50", "1e3", "100.0", "-0", "7", "1" + "0" * 45, "12345678901234567890.0", "0.10E+2"]


def test_numbers_in_text_fields_keep_their_characters(spark):
    # Made-up payloads; the title holds quotes, digits and a long run that the search for numbers must step over.
    post = json.dumps(_post(follower_count=0, title='a "1.5", -0 \\ ' + "x1.5 " * 20000))
    texts = [post.replace('"follower_count": 0', f'"follower_count": {n}') for n in WRITTEN_NUMBERS]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    strict = jk.with_members(df, "t").select("i", *jk.typed_fields())
    loose = df.select("i", decode_post_permissive(F.col("t").cast("binary")).alias("p")).select("i", "p.*")
    for out in (strict, loose):
        rows = out.orderBy("i").collect()
        assert [r["follower_count"] for r in rows] == WRITTEN_NUMBERS
        assert {r["title"] for r in rows} == {json.loads(post)["title"]}


def test_permissive_decode_takes_one_whole_object(spark):
    texts = ['{"category":"c"}', ' {"category":"c"}\n', '{"category":"c"} zzz', '{"category":"c"}{"category":"c"}',
             '{"category":"c"},{"category":"c"}', '{"category":"c","x":1,"x":2}', '["c"]', "5", '"c"', "", "null"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", decode_post_permissive(F.col("t").cast("binary")).alias("p")).select("i", "p.category").collect()
    assert {r["i"] for r in rows if r["category"] == "c"} == {0, 1, 5} and len(rows) == len(texts)
