"""Text corpus preprocessing for language-model training.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` columns, and:

- added columns replace input columns of the same name, while the others pass through unchanged;
- empty input produces an empty result with the usual schema;
- results do not depend on row order or partitioning.

Operators that compare documents identify them by id. Rows that share an id are treated as one
document and all get the same result; rows with a null id are excluded from comparisons.
"""
