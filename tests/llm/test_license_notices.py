"""License notices against a plain comparison of every run of words with every template."""

import math
import random
import re

from tickbars.llm.license_scan import LEAST_REACH, TEMPLATES, scan_licenses


def plain_notices(text, threshold):
    """The best containment per license over all runs of words that start anywhere in the text."""
    words, best = re.findall("[a-z0-9]+", text.lower()), {}
    for label, parts, template in TEMPLATES:
        own = template.replace(".", " ").split()
        needed, reach = min(math.ceil(threshold * len(set(own)) - 1e-9), len(set(own)) - 1), max(2 * len(own), LEAST_REACH)
        for at in range(len(words)):
            run = words[at: at + reach]
            common = len(set(own) & set(run))
            if common >= needed and all(re.search(f"(^| ){part}( |$)", " ".join(run)) for part in parts):
                best[label] = max(best.get(label, 0), common / len(set(own)))
    return sorted(best.items())


def test_notices_equal_a_plain_comparison(spark):
    rng, texts = random.Random(3), [None, "", "the the the"]
    for label, _, template in TEMPLATES * 2:
        words = template.replace(".", " ").split()
        for _ in range(rng.randrange(3)):
            del words[rng.randrange(len(words))]
        for _ in range(rng.randrange(4)):
            words.insert(rng.randrange(len(words)), rng.choice(["of", "license", "odd", "gnu"]))
        around = [" ".join(rng.choices(["some", "the", "of", "plain", "software", "2"], k=rng.choice([0, 5, 150]))) for _ in "ab"]
        texts.append(f"{around[0]}\n{' '.join(words)}\n{around[1]}")
    # Equal and missing ids: each row has its own notices.
    rows = [(None if k % 7 == 0 else k % 5, text) for k, text in enumerate(texts)]
    for threshold in (0.95, 0.8):
        found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), threshold).collect()
        order = lambda rows: sorted(rows, key=repr)
        got = order((r.doc_id, r.n_words, [(n.label, round(n.containment, 9)) for n in r.notices]) for r in found)
        want = order((i, len(re.findall("[a-z0-9]+", (text or "").lower())),
                      [(label, round(share, 9)) for label, share in plain_notices(text or "", threshold)]) for i, text in rows)
        assert got == want and sum(bool(n) for *_, n in got) > 30
