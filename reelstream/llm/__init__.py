"""Text preprocessing for language model training: filtering, deduplication and tokenization.

Operators take and return DataFrames; ``queries`` applies each to a stored table. The rest of the
library doesn't depend on this package.

Documents have ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- Null text is treated as empty, but remains null in the output.
- A null ``doc_id`` sorts last.
- Each input row produces one output row; rows with duplicate ids are evaluated on their own text.
- Extra columns never affect the result, regardless of their names.
- Empty input produces empty output with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so workers don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
