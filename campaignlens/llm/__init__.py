"""Jobs that prepare text collections for language-model training.

Every operator takes a DataFrame of texts (``doc_id``, ``text`` and whatever
else the table holds) and returns a DataFrame; ``runs`` reads the tables of a
data folder and applies one operator to a whole table.
"""
