"""DataFrame-to-DataFrame operators: decoding, pairing, reports, alerts, tables."""
