from parcelweave.cli import main
from parcelweave.llm import jobs

main(modules=[jobs])
