"""Quality rules against a plain-Python count of the same measures."""

import re
from collections import Counter

from tillroll.llm.quality_rules import apply_quality_rules, document_quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def measured(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_measures_match_plain_counts(spark, data_dir):
    odd = [(-1, None), (-2, ""), (-3, "a b c d e f g h a b c d e f g h"), (-4, "a " * 3000), (-4, "a " * 3000),
           (-5, "x\ny\nx\n \n \n"), (-6, " # "), (-7, "é\x0b\x0c|ü\r\n   x")]
    docs = spark.createDataFrame(odd, "doc_id long, text string").unionByName(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text"))
    want = Counter((r.doc_id, *measured(r.text)) for r in docs.collect())
    assert Counter(tuple(r)[:7] for r in apply_quality_rules(docs).collect()) == want


def test_kept_and_reasons(spark):
    prose = "the cat and the dog went to a house in the old town for it was late and they had no way home"
    rows = [(1, prose), (2, " ".join(f"{w}%%%" for w in prose.split())), (3, "xqz " + "kwv " * 2 + "zzt"),
            (4, " ".join(f"w{i}" for i in range(40)))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_words string")
    got = {r.doc_id: (r.base_failed, r.kept, r.broken_rules) for r in apply_quality_rules(docs).collect()}
    assert got[1] == (False, True, [])
    assert got[2] == (False, False, ["symbols_per_word", "stop_word_ratio"])
    assert got[3][:2] == (True, False)
    assert got[4] == (False, False, ["stop_word_ratio"])


def test_no_python_in_the_plan(spark, data_dir, capsys):
    document_quality_rules(spark, f"{data_dir}/sf0.001").explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_table(spark):
    assert apply_quality_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
