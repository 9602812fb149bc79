"""Entry point for ``python -m gaintree`` and ``spark-submit``."""

from gaintree.cli import main

if __name__ == "__main__":
    main()
