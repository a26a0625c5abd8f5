from tallyglass.cli import main

main()
