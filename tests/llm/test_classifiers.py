import random

import numpy as np
import samples

from rowtide.llm.language_id import identify_languages, learn_languages
from rowtide.llm.toxicity import learn_toxicity, score_toxicity

SYLLABLES = {"aa": ["tion", "ing", "the", "er", "ly"], "bb": ["sch", "ung", "ein", "zu", "keit"], "cc": ["ção", "os", "que", "ar", "lh"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def labelled(rng, n):
    return [(i, prose(rng, lang, rng.randrange(3, 80)), lang, "s", 0) for i in range(n) for lang in [rng.choice(list(SYLLABLES))]]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    known = learn_languages(samples.frame(spark, labelled(rng, 200)))
    unseen = labelled(rng, 200)
    odd = [(900, None, None, "s", 0), (901, "", None, "s", 0), (902, "12 34 !", None, "s", 0), (903, "漢字", None, "s", 0)]
    docs = samples.frame(spark, unseen + odd)
    found = {r.doc_id: r for r in identify_languages(docs, known).collect()}
    assert sum(found[r[0]].lang_pred == r[2] for r in unseen) >= 195
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert found[903].lang_pred in SYLLABLES and found[903].lang_score < 0.6
    assert all(0 <= r.lang_score <= 1 for r in found.values())


def test_filter_holds_what_it_learned(spark):
    known = learn_languages(samples.frame(spark, labelled(random.Random(2), 100)))
    assert (known.false_positives() < 0.01).all()
    nothing = learn_languages(samples.frame(spark, labelled(random.Random(2), 5)).limit(0))
    assert {r.lang_pred for r in identify_languages(samples.frame(spark, labelled(random.Random(2), 5)), nothing).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(3)
    insults = ["zork", "zorkish", "blarg", "grumf"]  # made up for this test

    def make(i, toxic):
        words = samples.prose(rng, rng.randrange(20, 200))
        for _ in range(len(words) // 20 + 1 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        return (i, " ".join(words), "en", "s", 0)

    train = [make(i, i % 5 == 0) for i in range(600)]
    toxic = samples.frame(spark, [r for r in train if r[0] % 5 == 0][:80])
    model = learn_toxicity(toxic, samples.frame(spark, train), prior=0.2)
    test = [make(i, i % 2 == 0) for i in range(200)]
    odd = [(900, None, "en", "s", 0), (901, "", "en", "s", 0)]
    score = {r.doc_id: r.toxicity for r in score_toxicity(samples.frame(spark, test + odd), model).collect()}
    assert np.mean([(score[i] >= 0.3) == (i % 2 == 0) for i in range(200)]) > 0.95
    assert score[900] == score[901] < 0.3


def test_toxicity_without_examples(spark):
    docs = samples.frame(spark, samples.documents())
    model = learn_toxicity(docs.limit(0), docs, prior=0.1)
    assert {round(r.toxicity, 3) for r in score_toxicity(docs, model).collect()} == {0.1}
