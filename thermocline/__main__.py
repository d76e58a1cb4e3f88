from thermocline.cli import main

main()
