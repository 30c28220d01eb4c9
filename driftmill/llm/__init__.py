"""Operators that turn a web crawl into training data for language models.

They extract, score, deduplicate, tokenise and pack texts, and search and deduplicate embeddings.
Unless documented otherwise, all operators follow these conventions:

- Null text is treated as empty, and long texts are never truncated.
- Every input row gets its own result, including duplicate rows and rows with a null id.
- An empty input produces an empty result with the usual schema.
- Output columns overwrite input columns of the same name; other extra columns have no effect.
"""

from driftmill.operators.lanes import register_pickle_by_value

register_pickle_by_value(__name__)
