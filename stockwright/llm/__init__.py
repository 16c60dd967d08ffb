"""Text corpus preprocessing for LLM training: filtering, deduplication, scanning, token files and sequence packing.

The rest of the library does not depend on this subpackage. ``queries`` applies each operator to a data directory.
"""
