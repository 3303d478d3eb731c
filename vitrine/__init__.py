"""Purchase analytics for a digital-products marketplace, built on Spark DataFrames.

The package turns the marketplace's purchase, account, product, subscription and
checkout-event tables into analysis-ready tables: a purchase feature table for
lifetime-value work, buyer classification, product taxonomy with imputed
categories, BRL-converted gross merchandise value, audits of the raw tables, and
streaming versions of the incremental feeds.

Layout:
    config      study window and decoding constants
    sources     declared table schemas, loading, validated ingest
    functions   column expressions (no data movement)
    operators   table-level building blocks, each a lazy DataFrame transform
    plans       end-to-end jobs composed from operators, and table maintenance
    streaming   Structured Streaming jobs over the incremental feeds
    jobs        one function per published table, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
