"""DataFrame transformations for decoding, models, audits and reports."""
