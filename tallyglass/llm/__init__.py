"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with `doc_id` and `text` columns and follows these conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- Texts are never truncated. Offsets are zero-based code point indices, with exclusive ends.
- Ids may be null or duplicated. Rows with the same id and text get the same result.
- Extra columns never affect the result, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
