from statlens.cli import main

main()
