import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendloom.llm import queries
from lendloom.llm.fuzzy_trie import LexiconTrie, allowed_edits
from lendloom.llm.toxic_hits import (
    ADDRESSED,
    OBFUSCATED,
    N_MATCH_KINDS,
    QUOTED,
    REPORTED,
    find_hits,
)
from lendloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.samples import DOCS_SCHEMA, LONG_TEXT, EDGE_CASE_ROWS
from tests.support import data_dir, physical_plan

# All insults in this module are synthetic test data.
LABELS_SCHEMA = "doc_id bigint, toxic int"

WORDS = st.lists(st.text("abé", min_size=1, max_size=12), min_size=1, max_size=30)


def edit_distance(a, b):
    prev_row, row = [], list(range(len(b) + 1))
    for i, char_a in enumerate(a):
        prev_prev_row = prev_row
        prev_row = row
        row = [i + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
            if i and j and (a[i - 1], char_a) == (char_b, b[j - 1]):
                row[-1] = min(row[-1], prev_prev_row[j - 1] + 1)
    return row[-1]


@given(WORDS, WORDS)
def test_trie_matches_agree_with_brute_force_edit_distance(terms, words):
    transposed = [
        t[:i] + t[i : i + 2][::-1] + t[i + 2 :]
        for t in terms[:3]
        for i in range(len(t))
    ]
    words = [*words, *transposed, *(term[1:] + "a" for term in terms), "a" * 200]
    matches = LexiconTrie(terms).match(pa.array(words))
    for word, term, distance in zip(words, *matches):
        distances = ((edit_distance(word, t), n) for n, t in enumerate(terms))
        candidates = [(d, n) for d, n in distances if d <= allowed_edits(terms[n])]
        assert (distance, term) == min(candidates) if candidates else term == -1


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What an IDIOT!!", 1),
        ("you are an id*ot", ADDRESSED),
        ('The sign read "go away, idiot" in red.', QUOTED),
        ("„Du Idiot“, stand da.", QUOTED),
        ("Il a lu « quel idiot ! » hier", QUOTED),
        ("They called Sam an idiot.", REPORTED),
        ("Kim said: 'you idiot'", QUOTED * REPORTED),
        ('"Fine," the idiot went on, "fine."', 1),
        ("It's that idiot, isn't it", 1),
        ('an idiot" here', 1),
    ],
)
def test_context_weight_distinguishes_quotation_from_abuse(text, weight):
    hits = find_hits(pa.array(['you said "', text, '" you']), LexiconTrie(["idiot"]))
    assert (list(hits.row), list(hits.weight)) == ([1], [pytest.approx(weight)])


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("idiot idoit diiot", [("idiot", 0), ("idiot", 1), ("idiot", 1)]),
        ("1d107 id!0t 1d10ts", [("idiot", OBFUSCATED)] * 3),
        (
            "iiiidiooooot fooooool f0000l",
            [("idiot", OBFUSCATED), *[("fool", OBFUSCATED)] * 2],
        ),
        ("t00l", [("tool", OBFUSCATED)]),
        ("7001 foal flool fo o ol", []),
        ("", []),
    ],
)
def test_matches_transposed_repeated_and_leetspeak_characters(text, found):
    trie = LexiconTrie(["idiot", "fool", "tool"])
    term_ids, match_kinds = divmod(find_hits(pa.array([text]), trie).cue, N_MATCH_KINDS)
    assert [
        (trie.terms[term_id], kind) for term_id, kind in zip(term_ids, match_kinds)
    ] == found


def test_learned_lexicon_flags_misspellings_but_not_benign_words(table):
    insults = [
        f"note{n} about that {w} next door"
        for n in range(20)
        for w in ("moron", "loser")
    ]
    duplicated_text = "moron " + " ".join(f"{n}bystander" for n in range(40))
    benign_texts = [f"note{n} about that closer shop next door" for n in range(200)]
    texts = [*insults, *(f"{duplicated_text} v{n}" for n in range(30)), *benign_texts]
    docs_df = table(DOCS_SCHEMA, *((i, text, None) for i, text in enumerate(texts)))
    model = fit_toxicity(
        docs_df, table(LABELS_SCHEMA, *((i, int(i < 70)) for i in range(len(texts))))
    )
    assert sorted(model.trie.terms) == ["loser", "moron"]

    toxic_texts = ["you m0ron", "a mooron, a total moronn", f"{LONG_TEXT} moron loser"]
    toxic_texts += ["you m0r0n", "you loooooser", "you mroon"]
    clean_texts = ["come closer", "3bystander waits", 'The word "moron" is rude.']
    scored_df = score_toxicity(
        table("text string", *zip(toxic_texts + clean_texts)), model
    )
    flagged = scored_df.filter(f"score >= {queries.DECISION_THRESHOLD}").collect()
    assert [row.text for row in flagged] == toxic_texts


def test_stem_with_many_toxic_variants_matches_unseen_variants(table):
    texts = [
        f"a dumb{suffix} remark" for suffix in ("er", "est", "ass", "bell", "o", "head")
    ]
    texts += [f"a dump{n} remark" for n in range(50)]
    docs_df = table(DOCS_SCHEMA, *((i, text, None) for i, text in enumerate(texts)))
    trie = fit_toxicity(
        docs_df, table(LABELS_SCHEMA, *((i, int(i < 6)) for i in range(len(texts))))
    ).trie
    assert trie.terms == [
        "dumb*",
        "dumbass",
        "dumbbell",
        "dumber",
        "dumbest",
        "dumbhead",
        "dumbo",
    ]
    assert list(trie.match(pa.array(["dumb", "dumb" * 50, "dum", "dumpy"]))[0]) == [
        0,
        0,
        -1,
        -1,
    ]


@pytest.mark.parametrize("times_seen", [1, 10])
def test_flags_stem_variants_with_misspelled_prefix(table, times_seen):
    variants = ["idiocy", "idiot", "idiotic", "idiots"]
    words = variants * times_seen
    texts = [f"note{n} about that {word} next door" for n, word in enumerate(words)]
    texts += [f"note{n} about that shop next door" for n in range(100)]
    docs_df = table(DOCS_SCHEMA, *((i, text, None) for i, text in enumerate(texts)))
    labels_df = table(
        LABELS_SCHEMA, *((i, int(i < len(words))) for i in range(len(texts)))
    )
    model = fit_toxicity(docs_df, labels_df, max_terms=1)

    toxic_texts = [
        f"you {word}"
        for word in ("idoit", "diiot", "diots", "ediocy", "indiotic", "idiotry")
    ]
    scored_df = score_toxicity(
        table("text string", *zip([*toxic_texts, "you pilot", "you shop"])), model
    )
    flagged = scored_df.filter(f"score >= {queries.DECISION_THRESHOLD}").collect()
    assert [row.text for row in flagged] == toxic_texts
    assert model.trie.terms == ["idio*", *variants]


def test_obfuscated_stem_takes_precedence_over_fuzzy_variant_match():
    hits = find_hits(pa.array(["l0ser closer loser"]), LexiconTrie(["lose*", "loser"]))
    assert list(zip(*divmod(hits.cue, N_MATCH_KINDS))) == [
        (0, OBFUSCATED),
        (1, 1),
        (0, 0),
    ]


def test_holdout_has_high_recall_and_low_false_positive_rate(spark, stored):
    scores_df = queries.toxicity_scores(spark, data_dir("sf0.1"))
    holdout_df = scores_df.filter("held_out").join(stored("labels", "sf0.1"), "doc_id")
    positive_rate_by_label = dict(
        holdout_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
    assert "Exchange" not in physical_plan(scores_df)


def test_scores_every_row_with_edge_case_documents_and_labels(table, odd_docs):
    labels_df = table(
        LABELS_SCHEMA,
        (1, 1),
        (4, 1),
        (4, 0),
        (5, 1),
        (6, None),
        (None, 1),
        (7, 0),
        (8, 1),
    )
    scored_df = score_toxicity(odd_docs, fit_toxicity(odd_docs, labels_df))
    scores = {row.text: row.score for row in scored_df.collect()}
    assert (scored_df.columns, scored_df.count()) == (
        odd_docs.columns,
        len(EDGE_CASE_ROWS),
    )
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )


@pytest.mark.parametrize(("known_terms", "flagged"), [([], 0), (["Moron"], 1)])
def test_flags_only_known_terms_without_labelled_rows(
    table, no_docs, known_terms, flagged
):
    model = fit_toxicity(no_docs, table(LABELS_SCHEMA), known_terms=known_terms)
    assert score_toxicity(no_docs, model).collect() == []
    scored_df = score_toxicity(table("text string", ("you moron",), ("hello",)), model)
    assert scored_df.filter(f"score >= {queries.DECISION_THRESHOLD}").count() == flagged
