"""Entry point for ``python -m cellarscope`` and ``spark-submit``."""

from cellarscope.cli import main

if __name__ == "__main__":
    main()
