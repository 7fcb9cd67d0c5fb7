"""Build language model requests and parse recorded replies into tables. This package never calls a model.

A reply table has ``reply_id``, ``task``, ``table_name``, ``column_name``, ``received_at`` and the ``reply`` text.
"""
