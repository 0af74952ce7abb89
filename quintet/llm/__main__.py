"""Run or list corpus queries from the command line."""

from quintet.__main__ import main

if __name__ == "__main__":
    main(subjects=["quintet.llm"])
