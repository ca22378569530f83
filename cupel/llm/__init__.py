"""Text corpus preprocessing for LLM training. Nothing else in Cupel depends on this package.

Unless documented otherwise, each operator takes a DataFrame with `doc_id` and `text`, and

- returns each input row once, with all its columns. Output columns are added, overwriting
  input columns of the same name. No other column names are reserved;
- processes texts of any length without truncation, and treats null text as empty;
- treats rows with the same `doc_id` and `text` as one document, giving each the same result;
- orders documents by `doc_id`, nulls last, with a hash of the text as the tiebreaker;
- returns an empty DataFrame with the usual output schema for empty input.
"""
