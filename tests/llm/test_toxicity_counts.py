"""Toxicity: what the classifier learns does not depend on how rows are spread over tasks."""

from __future__ import annotations

import numpy as np

from cellscope.llm import toxicity


def test_rare_ngrams_count_over_all_tasks(spark):
    # Made-up texts: each rare word stands in two documents, which fall into different tasks.
    texts = [f"plain text {'kwyjibo' if i % 4 == 0 else 'garden'}{i // 8} and more" for i in range(160)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int")
    one, many = (toxicity.train(docs.repartition(n), labels, features=300) for n in (1, 20))
    assert (one.weights != 0).sum() > 50
    assert np.array_equal(one.weights != 0, many.weights != 0)
    assert np.allclose(one.score(texts), many.score(texts), atol=1e-3)
