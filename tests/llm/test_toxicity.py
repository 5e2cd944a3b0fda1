import random

import numpy as np

from reelgrid.llm.toxicity import FEATURES, Lexicon, fit_isotonic, fit_toxicity, score_toxicity, text_features
from tests.llm.helpers import documents, odd_texts


def test_unseen_documents_are_told_apart(spark):
    """Made-up texts; toxic ones hold invented insults with changing endings."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9)))
    insult = lambda: rng.choice(["grobx", "zilpf", "vuzzk"]) + word()[:3]

    def text(toxic):
        words = [word() for _ in range(rng.randrange(30, 90))]
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), insult())
        return " ".join(words)

    label = [int(rng.random() < 0.3) for _ in range(900)]
    docs = documents(spark, [text(y) for y in label]).withColumnRenamed("lang", "score")
    labels = spark.createDataFrame([(i, y) for i, y in enumerate(label[:600])] + [(None, 1), (3, None), (4, 7)], "doc_id long, toxic int")
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).where("doc_id >= 600").collect()
    assert sum(row.predicted == label[row.doc_id] for row in scored) / 300 > 0.97
    # Scores are probabilities: their mean is near the share of toxic texts.
    assert abs(np.mean([row.score for row in scored]) - np.mean(label[600:])) < 0.05


def test_features_see_stems_disguises_and_whom_they_address():
    lexicon = Lexicon({"scoundrel": 3.0, "blath-": 2.0})
    row = dict(zip(FEATURES, text_features("You blatherer, you SC0UNDREL! A calm day ends here without any further words.", lexicon), strict=True))
    assert (row["hits"], row["stem_hits"], row["disguised_hits"], row["near_second_person"], row["strongest"]) == (2, 2, 1, 1, 3)
    assert text_features(None, lexicon) == text_features("", lexicon) and len(text_features("", lexicon)) == len(FEATURES)


def test_isotonic_fit_is_the_best_rising_one():
    """Against the least mean of all later blocks' greatest means, which defines the fit."""
    rng = np.random.default_rng(2)
    scores, labels = np.sort(rng.random(60)), (rng.random(60) < np.linspace(0.1, 0.9, 60)).astype(float)
    edges, heights = fit_isotonic(scores, labels)
    best = [max(min(labels[a : b + 1].mean() for b in range(i, 60)) for a in range(i + 1)) for i in range(60)]
    assert (np.diff(heights) >= 0).all()
    groups = np.searchsorted(edges[1::2], scores)
    assert [best[i] == best[i + 1] for i in range(59)] == [groups[i] == groups[i + 1] for i in range(59)]


def test_odd_rows(spark):
    docs = documents(spark, odd_texts())
    nothing = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {row.score for row in score_toxicity(docs, nothing).collect()} == {0.5}
    one_sided = fit_toxicity(docs, spark.createDataFrame([(i, 0) for i in range(9)], "doc_id long, toxic int"))
    assert all(0 <= row.score < 0.5 for row in score_toxicity(docs, one_sided).collect())
    assert score_toxicity(docs.limit(0), nothing).collect() == []
