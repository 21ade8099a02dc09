"""Language identification on held-out texts."""

from __future__ import annotations

import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np

from featurestream.llm import language
from tests.llm.samples import documents

#: Common words of three languages.
WORDS = {
    "de": "der die und nicht ein schreiben zwischen durch wirklich straße".split(),
    "es": "el los pero una hablar nosotros también mañana quiero donde".split(),
    "ru": "это который человек сказать между только сегодня потому".split(),
}


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(1)
    langs = [rng.choice(list(WORDS)) for _ in range(150)]
    texts: list[str | None] = [" ".join(rng.choices(WORDS[lang], k=rng.randint(3, 40))) for lang in langs]
    odd = [None, "", "123 -- 456", "und " * 50_000]
    docs = documents(spark, texts + odd, lang=langs + [None, "de", None, None])
    found = {r.doc_id: r.language for r in language.identify(docs, docs.where("doc_id < 75")).collect()}
    right = sum(found[k].lang_pred == langs[k] for k in range(75, 150))
    assert right >= 73
    assert [found[k].lang_pred for k in range(150, 154)] == ["und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_report_learns_nothing_from_held_out_labels(spark, tmp_path):
    rng = random.Random(4)
    langs = [rng.choice(list(WORDS)) for _ in range(120)]
    texts = [" ".join(rng.choices(WORDS[lang], k=20)) for lang in langs]
    apart = [zlib.crc32(str(k).encode()) % 4 == 2 for k in range(120)]
    wrong = ["xx" if out else lang for lang, out in zip(langs, apart)]
    reports = []
    for name, given in (("right", langs), ("wrong", wrong)):
        documents(spark, texts, lang=given).coalesce(1).write.parquet(str(tmp_path / name / "documents.parquet"))
        reports.append({r.doc_id: r for r in language.language_report(spark, str(tmp_path / name)).collect()})
    assert [reports[0][k].held_out for k in range(120)] == apart and any(apart)
    assert [reports[0][k].lang_pred for k in range(120)] == [reports[1][k].lang_pred for k in range(120)] == langs


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["some text"])
    assert language.identify(docs, docs.where("false")).first().language.lang_pred == "und"
    assert language.identify(docs.where("false"), docs).count() == 0


def test_predictions_do_not_depend_on_the_batch():
    texts = ["der mann und die frau", "el hombre y la mujer", ""]
    together = language.profiles(texts)
    assert all(abs(together[k] - language.profiles([t])[0]).max() < 1e-3 for k, t in enumerate(texts))


def test_many_short_texts_need_little_memory():
    rng = random.Random(3)
    texts = ["".join(chr(0x4E00 + rng.randrange(20_000)) for _ in range(40)) for _ in range(10_000)]
    language.letter_vectors()
    tracemalloc.start()
    found = [language.profiles(texts[a:b]) for a, b in language.batches(texts)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(map(len, found)) == 10_000 and peak < 500 << 20


def test_profiles_are_sums_of_bound_letters():
    texts, letters = ["aba ba", "", "Éa", "1"], language.letter_vectors()
    for text, profile in zip(texts, language.profiles(texts)):
        grams, expected = Counter(language.trigrams(text).tolist()), 0
        for gram, count in grams.items():
            codes = gram // language.LETTERS**2, gram // language.LETTERS % language.LETTERS, gram % language.LETTERS
            bound = letters[codes[0]] * np.roll(letters[codes[1]], 1) * np.roll(letters[codes[2]], 2)
            expected = expected + count**0.5 * bound
        assert np.allclose(profile, expected, atol=1e-3)
