"""tiffin: order analytics on Spark.

Turns raw, text-only food-delivery order loads into a tested, typed order
model, resolves restaurant spellings to golden records, publishes the model
only when its data tests pass, and reports retention and lateness. It also
works on logs of a SQL-writing assistant: reply parsing, SQL extraction,
checked execution and token cost.

Every operator takes and returns a DataFrame (or a Column) and stays lazy;
only the sinks and the checked publish run actions.
"""

__all__ = ["settings"]
