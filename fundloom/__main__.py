from fundloom.cli import main

main()
