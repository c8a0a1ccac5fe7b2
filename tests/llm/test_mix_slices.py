"""Which documents of a source have to be put in order for a mix."""

from opsframe.llm import mixing


def test_full_sources_are_not_put_in_order(spark, monkeypatch):
    seen = []
    with_slices = mixing._with_slices
    monkeypatch.setattr(mixing, "_with_slices", lambda *args: seen.append(with_slices(*args)) or seen[-1])
    # Made-up texts; the small source reaches its limit of copies.
    rows = [(i, "small" if i < 20 else "large", "some words of text") for i in range(400)]
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(
        spark.createDataFrame(rows, "doc_id bigint, source string, text string"), weights=(1, 3)).collect()}
    assert {copies[i] for i in range(20)} == {3}
    assert {r.host for r in seen[0].where("slice is not null").select("host").distinct().collect()} == {"slarge"}
