import json

from rivulet.plans import posts
from tests.oracle import assert_same, duck


def _python_posts(root):
    raw = duck(root, "SELECT DISTINCT msg_offset, value FROM posts")
    out = []
    for off, v in zip(raw.msg_offset, raw.value):
        try:
            obj = json.loads(v)
        except (TypeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue
        s = lambda x: x if isinstance(x, str) else None
        user = obj.get("user") if isinstance(obj.get("user"), dict) else {}
        pid = obj.get("id")
        out.append({"msg_offset": int(off), "post_id": pid if isinstance(pid, int) and not isinstance(pid, bool) else None,
                    "text": s(obj.get("text")), "user_lang": s(user.get("lang")), "lang": s(obj.get("lang")),
                    "has_text": "text" in obj})
    return out


def _terms(text):
    import re
    return [t for t in re.split(r"[ \t\n\r\f]+", text.lower()) if t != ""]


def test_parse_posts(spark, any_root):
    root = any_root
    expect = sorted((p["msg_offset"], p["post_id"], p["text"], p["user_lang"], p["lang"]) for p in _python_posts(root))
    got = sorted(tuple(r) for r in posts.parse_posts(spark, root).collect())
    assert got == expect


def test_language_mix(spark, any_root):
    root = any_root
    counts = {}
    for p in _python_posts(root):
        if p["has_text"]:
            counts[p["user_lang"]] = counts.get(p["user_lang"], 0) + 1
    got = {r["user_lang"]: (r["posts"], r["english"]) for r in posts.post_language_mix(spark, root).collect()}
    assert got == {k: (v, k == "en") for k, v in counts.items()}


def _english_terms(root):
    rows = []
    for p in sorted(_python_posts(root), key=lambda p: p["msg_offset"]):
        if p["text"] is not None and p["user_lang"] == "en":
            for i, t in enumerate(_terms(p["text"])):
                rows.append((p["msg_offset"], i + 1, t))
    return rows


def test_post_terms(spark, any_root):
    root = any_root
    got = sorted(tuple(r) for r in posts.post_terms(spark, root).collect())
    assert got == sorted(_english_terms(root))


def test_running_counts_and_totals(spark, any_root):
    root = any_root
    seen, expect, totals = {}, [], {}
    for off, pos, w in _english_terms(root):
        seen[w] = seen.get(w, 0) + 1
        expect.append((off, pos, w, seen[w]))
    got = sorted(tuple(r) for r in posts.post_word_running_counts(spark, root).collect())
    assert got == sorted(expect)
    got_totals = {r["word"]: r["total"] for r in posts.running_word_totals(spark, root).collect()}
    assert got_totals == seen


def test_trending_words(spark, any_root):
    assert_same(posts.trending_post_words(spark, any_root), duck(any_root, posts.TRENDING_POST_WORDS_SQL))
