import random

from changeyard.llm.spelling import count_words, spelling_variants


def one_edit(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long))) if len(long) == len(short) + 1 else False


def one_by_one(counts):
    """Every word compared with every other."""
    words = {w: n for w, n in counts.items() if n >= 2}
    near = {w: sorted((v for v in words if one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= 10 * words[w] else None for w in words}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


def test_variants_equal_comparing_all_words(llm_spark):
    random.seed(5)
    counts = {"".join(random.choice("abcé") for _ in range(random.randint(1, 6))): random.choice([1, 2, 3, 20, 30, 200, 2000]) for _ in range(900)}
    # Made-up words: a chain of forms over several steps, and a very long pair.
    counts |= {"xxxxxxxa": 2, "xxxxxxab": 20, "xxxxxabb": 200, "xxxxabbb": 5, "xxxxxabc": 2000, "xxxxabc": 20000, "xxxabc": 200000}
    counts |= {"w" * 5000: 2, "w" * 4999: 20}
    rows = llm_spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long").selectExpr("*", "'x' form")
    found = spelling_variants(rows).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert sorted(map(tuple, found)) == one_by_one(counts)
    assert spelling_variants(rows.limit(0)).count() == 0


def test_words_are_whole_runs_of_letters(odd_docs, llm_spark):
    texts = ["Élégant élégant ÉLÉGANT", "notes2remember remember_REMEMBER", None, "", "Привет ×÷×÷×÷×"]
    found = count_words(llm_spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()
    assert dict(map(tuple, found)) == {"Élégant": 1, "élégant": 1, "ÉlÉgant": 1, "remember": 3, "×÷×÷×÷×": 1}
    assert {r["word"]: r["n"] for r in count_words(odd_docs).collect()}["x" * 20_000] == 1
