"""Short and rearranged test items, against greedy tiling by plain comparison.

All texts are made up for the tests.
"""

import random

from pyspark.sql import functions as F

from meteolake.llm import decontamination, language

WORDS = [f"w{n}" for n in range(60)]


def tiled_share(text: list[str], item: list[str]) -> float:
    """Share of the item that greedy tiles of three words and more cover, longest first."""
    text, item, marked = list(text), list(item), 0
    while True:
        best = (2, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n] is not None:
                    n += 1
                if n > best[0]:
                    best = (n, a, b)
        n, a, b = best
        if n < 3:
            return marked / len(item)
        text[a:a + n], item[b:b + n] = [0] * n, [None] * n
        marked += n


def test_leaks_equal_plain_tiling(spark):
    choose = random.Random(4)
    items = [choose.choices(WORDS, k=choose.choice([3, 4, 12, 20])) for _ in range(25)]
    texts = []
    for number in range(120):
        item = items[number % len(items)]
        size = choose.choice([3, 4, 7])
        parts = [item[i:i + size] for i in range(0, len(item), size)]
        choose.shuffle(parts)
        text = choose.choices(WORDS, k=30)
        for part in parts[choose.randint(0, 1):]:
            text += part + choose.choices(WORDS, k=choose.randint(0, 25))
        texts.append(text)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(90, "w1 w2"), (91, None), (92, "")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(docs, benchmark).collect()}
    expected = {(d, i): tiled_share(t, w) for d, t in enumerate(texts) for i, w in enumerate(items)}
    assert found == {pair for pair, share in expected.items() if share >= decontamination.COVERAGE}
    assert 50 < len(found) < len(expected) / 10  # the made-up texts hold leaks and are mostly clean pairs


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "ein kurzer Text", "de"), (2, "a short text", "en")] * 30, "doc_id long, text string, lang string")
    model = language.train_language_model(docs)
    odd = spark.createDataFrame([("½ ①",), ("12 _ !",), ("½ a",), (None,)], "text string")
    found = [r.l["lang"] for r in odd.select(language.language_of(F.col("text"), model).alias("l")).collect()]
    assert [lang == language.UNKNOWN for lang in found] == [True, True, False, True]
