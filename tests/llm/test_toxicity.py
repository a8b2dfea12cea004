"""Tests for text deobfuscation and toxicity scoring on held-out texts. Toxic samples are synthetic."""

import random

import pyarrow as pa
import pytest

from shelfledger.llm.deobfuscation import restore_texts
from shelfledger.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.rows import (
    collect_by_doc_id,
    create_documents_df,
    create_labels_df,
    create_edge_case_documents_df,
    generate_text,
)

INSULTS = ["idiot", "stupid", "loser", "worthless", "scum"]
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "L0S3R!": "loser!",
    "s t u p i d": "stupid",
    "s.c.u.m.": "scum.",
    "l-0-s-3-r": "loser",
    "stuuuuupiiid": "stupid",
    "worthl3sssss": "worthless",
    "idiiot": "idiot",
}


def text_of(number, disguise=str):
    words = generate_text(number, 30 + number % 200).split()
    rng = random.Random(number)
    if number % 5 == 0:
        for _ in range(2 + len(words) // 50):
            words.insert(rng.randrange(len(words)), disguise(rng.choice(INSULTS)))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    )
    return fit_toxicity(create_documents_df(spark, map(text_of, range(400))), labels_df)


def test_restores_only_obfuscated_words(spark, model):
    plain_text = "Taru, 2024: 100 + 33 | kerlo!! é 中文 😀\nworthless"
    texts = [f"bata {word} kerlo" for word in OBFUSCATION_CASES] + [plain_text]
    restored = collect_by_doc_id(
        restore_texts(create_documents_df(spark, texts), model.restorer), "restored"
    )
    assert restored == [f"bata {word} kerlo" for word in OBFUSCATION_CASES.values()] + [
        plain_text.lower()
    ]


def test_batch_restore_matches_per_text_restore(model):
    texts = [
        "s t",
        "u p i d",
        "",
        "lo",
        "oooo",
        "1" * 300 + "a" * 300,
        *OBFUSCATION_CASES,
    ]
    batch_results = model.restorer.restore(pa.array(texts)).to_pylist()
    assert batch_results == [
        model.restorer.restore(pa.array([text]))[0].as_py() for text in texts
    ]


@pytest.mark.parametrize(
    "disguise",
    [
        str,
        ".".join,
        lambda word: word.translate(str.maketrans("ieos", "1305")),
        lambda word: word[:2] + word[2] * 4 + word[3:],
    ],
    ids=["plain", "spaced", "leet", "stretched"],
)
def test_held_out_accuracy_with_unseen_obfuscations(spark, model, disguise):
    held_out_seeds = range(1000, 1200)
    scores = collect_by_doc_id(
        score_toxicity(
            create_documents_df(
                spark, [text_of(seed, disguise) for seed in held_out_seeds]
            ),
            model,
        ),
        "score",
    )
    assert (
        sum(
            (score >= 0.5) == (seed % 5 == 0)
            for seed, score in zip(held_out_seeds, scores)
        )
        >= 196
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs_df = create_edge_case_documents_df(spark, "stupid idiot")
    scores = collect_by_doc_id(score_toxicity(docs_df, model), "score")
    assert scores[0] == scores[1] == scores[2] < 0.1 and scores[0] < scores[3]
    assert 0.5 < scores[4] == scores[5] == scores[6]
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()
    assert set(
        collect_by_doc_id(
            score_toxicity(
                docs_df,
                fit_toxicity(
                    create_documents_df(spark, []), create_labels_df(spark, [])
                ),
            ),
            "score",
        )
    ) == {0.5}
    non_toxic_labels_df = create_labels_df(
        spark, [(1, 0), (2, None), (None, 1), (4, 0), (5, 0), (5, 1)]
    )
    assert (
        max(
            collect_by_doc_id(
                score_toxicity(docs_df, fit_toxicity(docs_df, non_toxic_labels_df)),
                "score",
            )
        )
        < 0.5
    )
