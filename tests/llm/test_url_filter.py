"""Tests for rule-based URL filtering and learned path templates."""

from pyspark.sql import functions as F

from tests.llm.corpora import (
    generate_text,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support.compare import collect_sorted
from tests.support.tables import make_df
from tillbook.llm import queries
from tillbook.llm.url_filter import classify_urls, learn_templates


def test_url_verdicts_use_longest_matching_rule_and_fall_back_to_labels(
    spark, tmp_path
):
    deep_path = "/a" * 20_000
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://com/?to=http://net/es/": ("com", "/", "com/", "allow"),
        "HTTP://Blog.EXAMPLE.com/en/A?x=/#y": (
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://É.example.net/fr/\n#/es/": (
            "É.example.net",
            "/fr/\n",
            "net/fr/",
            "block",
        ),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
        "http://example.net?/es/": ("example.net", "", None, "allow"),
        f"://deep.example{deep_path}": ("deep.example", deep_path, None, "allow"),
        **{
            f"http://junk.example/p/{n}": ("junk.example", f"/p/{n}", None, "block")
            for n in range(10)
        },
        **{
            f"http://good.example/p/{n}": ("good.example", f"/p/{n}", None, "allow")
            for n in range(10, 30)
        },
        "http://junk.example.com/p/1": ("junk.example.com", "/p/1", "com/", "allow"),
    }
    pages = [(i or None, url, None) for i, url in enumerate(cases)]
    labels = [
        *((n, int(n >= 10), 0) for n in range(2, 30)),
        (None, 0, 0),
        (1, None, None),
    ]
    result_df = queries.url_verdicts(
        spark, write_corpus(tmp_path, pages=[pages[0], *pages], labels=labels)
    )
    expected = [(i or None, *outcome) for i, outcome in enumerate(cases.values())]
    assert collect_sorted(result_df, "page_id", "host", "path", "rule", "verdict") == [
        expected[0],
        *expected,
    ]


def test_templates_generalise_variable_segments_and_merge_similar_branches(either_join):
    names = sorted(set(split_words(generate_text(0, 40, 40).lower().rstrip("."))))
    training_paths = [
        *((f"/{section}/{n}", 0) for section in ("news", "sport") for n in range(30)),
        *((f"/{section}/{n}", 1) for section in ("ads", "promo") for n in range(30)),
        *(
            (f"/user/{name}/{page}", int(page == "links"))
            for name in names
            for page in ("links", "posts")
        ),
        *(
            (f"/user/{name}/{page}", None)
            for name in names[:20]
            for page in ("links", "posts")
        ),
        ("/user/unlabelled/links", None),
    ]
    urls = [(f"http://site.example{path}", label) for path, label in training_paths] + [
        ("http://once.example/ads/1", 1)
    ]
    labelled_df = make_df("url string, label int", urls).withColumn(
        "unwanted", F.col("label") == 1
    )
    templates = learn_templates(with_conflicting_columns(labelled_df))

    test_paths = [
        "/sport/777",
        "/promo/777",
        "/user/unlabelled/links",
        f"/user/{names[-1]}/posts",
        "/never/seen",
    ]
    pages = [
        *enumerate(f"http://site.example{path}" for path in test_paths),
        (5, "http://once.example/ads/2"),
    ]
    result_df = classify_urls(
        with_conflicting_columns(make_df("page_id bigint, url string", pages)),
        templates,
    )
    assert [
        row[1:] for row in collect_sorted(result_df, "page_id", "template", "verdict")
    ] == [
        ("/(news+1)/{n}", "allow"),
        ("/(ads+1)/{n}", "block"),
        ("/user/*/links", "block"),
        ("/user/*/posts", "allow"),
        (None, "allow"),
        ("/ads/{n}", "allow"),
    ]


def test_templates_distinguish_branches_at_any_depth(either_join):
    slugs = sorted(set(split_words(generate_text(0, 30, 30).lower().rstrip("."))))
    expected = {"/a/b": ("/a/b", None)}
    for prefix in ("/a/b/c/d/e", "/a/b/c/d/e/ads" + "/f" * 500):
        for section in ("ads", "news"):
            expected |= {
                f"{prefix}/{section}/{slug}": (
                    f"{prefix}/{section}/*",
                    int(section == "ads"),
                )
                for slug in slugs
            }
    rows = [
        (i, f"http://site.example{path}", label)
        for i, (path, (_, label)) in enumerate(expected.items())
    ]
    pages_df = make_df("page_id bigint, url string, label int", rows).withColumn(
        "unwanted", F.col("label") == 1
    )
    actual = collect_sorted(
        classify_urls(pages_df, learn_templates(pages_df)),
        "page_id",
        "template",
        "verdict",
    )
    assert [row[1:] for row in actual] == [
        (template, "block" if label else "allow")
        for template, label in expected.values()
    ]
