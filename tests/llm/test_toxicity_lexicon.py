import random

from tallylake.llm import toxicity
from tests.llm.corpus import collect_by_doc_id, make_corpus_df, documents, generate_text

# Synthetic insults used as test data.
INSULTS = ("idiot", "stupid", "loser", "trash")


def train_model(spark, examples):
    labels = make_corpus_df(
        spark, "labels", [(n, None, toxic) for n, (_, toxic) in enumerate(examples)]
    )
    return toxicity.train_toxicity(
        documents(spark, [text for text, _ in examples]), labels
    )


def test_near_duplicates_of_long_toxic_text_do_not_bias_lexicon(spark):
    examples = [
        (
            f"{generate_text(n, 30)} {INSULTS[n // 5 % 4] if n % 5 == 0 else ''}",
            int(n % 5 == 0),
        )
        for n in range(1000)
    ]
    rng = random.Random(0)
    base_words = generate_text("long", 3000).split()
    for n in range(300):
        near_duplicate = list(base_words)
        for i in rng.sample(range(len(near_duplicate)), 30):
            near_duplicate[i] = generate_text(f"edit {n} {i}", 1)
        examples.append((" ".join([*near_duplicate, "idiot"]), 1))
    model = train_model(spark, examples)
    texts = [f"{generate_text(insult, 30)} {insult}" for insult in INSULTS] + [
        " ".join(base_words),
        generate_text("clean", 30),
    ]
    actual = collect_by_doc_id(toxicity.score_toxicity(documents(spark, texts), model))
    assert [actual[n].predicted for n in range(len(texts))] == [1, 1, 1, 1, 0, 0]
    assert len(model.lexicon) < 100


def test_lexicon_includes_all_terms_with_sufficient_support(spark):
    rng = random.Random(0)
    # Synthetic three-character insults, too short to have stems.
    insults = [
        f"{a}{b}{c}"
        for a in "bcdfghjklmnpqrstvwxz"
        for b in "aeiouy"
        for c in "bcdfghjklmnpqrstvwxz"
    ]
    examples = [(" ".join(rng.sample(insults, len(insults))), 1) for _ in range(8)]
    model = train_model(
        spark, examples + [(generate_text(n, 10), 0) for n in range(100)]
    )
    assert len(model.lexicon) >= len(insults) == 2400
