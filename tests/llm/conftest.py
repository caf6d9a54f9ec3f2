"""Skip these tests where the tokenizer files that they read are not installed."""

import os

if "TOKENIZER_DIR" not in os.environ:
    collect_ignore_glob = ["test_*.py"]
