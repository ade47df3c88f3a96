from citeloom.cli import main

main()
