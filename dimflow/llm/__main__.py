"""`python -m dimflow.llm COMMAND`."""

from dimflow.llm.cli import main

main()
