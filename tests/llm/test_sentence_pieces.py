import numpy as np
import pyarrow as pa
import sentencepiece
from corpus import SCHEMA, documents, made_texts

from strata.llm.sentence_pieces import PieceModel, decode_pieces, default_model, encode_pieces, piece_report

TEXTS = [*(t or "" for t in made_texts()), " ", "  Hello  world\n x ▁ y", "a b ﬁ ½ \t c\u0000d<s> 日本語 🤗 é", " " * 70, "aaaaaaaaaaaaaaa ==================",
         "    def f(x):\n        return {x: 'naïve'}  # 12,345.67"]


def test_ids_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    ids, counts = encode_pieces(pa.array(TEXTS), default_model())
    assert np.split(ids, np.cumsum(counts)[:-1])[0].tolist() == library.encode(TEXTS[0])
    assert ids.tolist() == [i for text in library.encode(TEXTS) for i in text]
    assert decode_pieces(ids, counts, default_model()).to_pylist() == [t.replace("▁", " ") for t in TEXTS]


def test_unigram_scores_decide_without_merges():
    model = PieceModel(default_model())
    model.merges = False
    scores = lambda ids: sum(model.scores[i] for i in ids)
    for word in ["▁internationally", "▁unbelievable", "abcabc"]:
        ids, _ = model.encode(pa.array([word]))
        best = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = max(best[start] + model.scores[model.ids[word[start:end]]] for start in range(end) if word[start:end] in model.ids)
        assert "".join(model.pieces[i] for i in ids) == word and np.isclose(scores(ids), best[-1])


def test_report_and_broken_bytes(spark):
    rows = piece_report(documents(spark, made_texts()), default_model()).collect()
    assert len(rows) == len(made_texts()) and {r["n_tokens"] for r in rows if not made_texts()[r["doc_id"]]} == {0}
    assert piece_report(spark.createDataFrame([], SCHEMA), default_model()).count() == 0
    assert decode_pieces(np.array([3 + 0xC3, 3 + 0x41], np.uint32), np.array([2]), default_model()).to_pylist() == ["A"]
