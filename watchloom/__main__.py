from watchloom.cli import main

main()
