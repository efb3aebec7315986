from shelfline.cli import main

main()
