from lumagrade.cli import main
from lumagrade.llm import queries

if __name__ == "__main__":
    main(offered={name: getattr(queries, name) for name in queries.__all__})
