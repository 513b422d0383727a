"""Column-level rules as native Spark expressions (no Python UDFs).

``cleaning_rules`` holds the lenient rules used when a raw feed is cleaned;
``loading_rules`` holds the stricter rules applied to text when it is loaded
into the warehouse.  The two rule sets differ on purpose (for example a
4-digit zip code is padded by both, but ``7501.0`` becomes ``07501`` when
cleaning and ``75010`` when loading), so both are kept.
"""
