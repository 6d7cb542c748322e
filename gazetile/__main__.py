from gazetile.cli import main

main()
