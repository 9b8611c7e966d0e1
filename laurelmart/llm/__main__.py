"""Makes the package runnable with ``python -m`` and ``spark-submit``."""

from laurelmart.llm.cli import main

if __name__ == "__main__":
    main()
